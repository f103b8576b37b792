-- The distance of trades from the previous close.
SELECT
    sector, bias, count(*) AS trade_count, count(gap) AS marked_count,
    count(*) FILTER (abs(gap) <= 1) AS within_one_count, avg(abs(gap)) AS mean_error, median(abs(gap)) AS median_error
FROM marked_quotes
JOIN security_sectors USING (sec_id)
WHERE bias IN ('TRADE', 'TRADE CONFIRM', 'BWIC COVER')
GROUP BY ALL
