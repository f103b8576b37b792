-- Each trade with its earliest confirmation within two hours.
SELECT DISTINCT ON (t.quote_id, t.sec_id)
    t.quote_id, t.sec_id, t.contributor, t.price, t.quote_time,
    c.quote_id AS confirm_quote_id, c.quote_time AS confirm_time
FROM (FROM matched_quotes WHERE bias = 'TRADE') t
LEFT JOIN (FROM matched_quotes WHERE bias = 'TRADE CONFIRM') c
    ON c.sec_id = t.sec_id AND c.contributor = t.contributor AND c.price = t.price
    AND c.quote_time BETWEEN t.quote_time AND t.quote_time + INTERVAL 2 HOUR
ORDER BY c.quote_time, c.quote_id
