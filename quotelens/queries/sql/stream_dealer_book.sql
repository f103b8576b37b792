-- Each dealer's last quote on each security.
SELECT DISTINCT ON (sec_id, contributor)
    sec_id, contributor, quote_id, quote_time, bias, price_bid, price_ask,
    count(*) OVER (PARTITION BY sec_id, contributor) AS quote_count
FROM matched_quotes
ORDER BY quote_time DESC, quote_id DESC
