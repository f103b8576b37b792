-- Each security's quotes over the seven days that end with a quoted day.
SELECT
    d.sec_id, d.quote_date, count(*) AS quote_count, count(DISTINCT contributor) AS dealer_count,
    count(DISTINCT m.quote_date) AS active_days, count(*) FILTER (bias IN ('TRADE', 'TRADE CONFIRM')) AS trade_count
FROM (SELECT DISTINCT sec_id, quote_date FROM matched_quotes) d
JOIN matched_quotes m ON m.sec_id = d.sec_id AND m.quote_date BETWEEN d.quote_date - 6 AND d.quote_date
GROUP BY ALL
