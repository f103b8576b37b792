-- The amount and the age of each universe security's stored color.
SELECT
    sec_id,
    count(row_no) AS history_rows,
    max(quote_date) FILTER (quote_date <= DATE '2024-01-30') AS last_quote_date,
    (DATE '2024-01-30' - last_quote_date)::INTEGER AS age_days,
    CASE WHEN age_days IS NULL THEN 'NONE' WHEN age_days < 7 THEN 'RECENT' ELSE 'OLD' END AS freshness
FROM (SELECT DISTINCT sec_id FROM security_universe)
LEFT JOIN color_history USING (sec_id)
GROUP BY sec_id
