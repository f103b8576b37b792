-- The quoted security-days without a pick.
SELECT
    sec_id, quote_date, if(bool_or(passes_confidence), 'SPLIT_MEDIAN', 'TAINTED_LEADER') AS reason,
    count(DISTINCT quote_id) AS quote_count, lower_price, upper_price
FROM scoped_steps
WHERE runs = 'all'
GROUP BY ALL
HAVING NOT bool_or(passes_median)
