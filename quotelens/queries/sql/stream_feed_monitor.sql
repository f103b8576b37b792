-- Each dealer's quotes per hour.
SELECT
    coalesce(contributor, 'UNKNOWN') AS contributor, date_trunc('hour', quote_time) AS hour_start,
    count(*) AS quote_count,
    count(*) FILTER (reason IS NULL) AS eligible_count,
    count(*) FILTER (price_bid IS NULL AND price_ask IS NULL) AS unpriced_count,
    count(*) FILTER ((confidence >= 8) IS NOT true) AS weak_count
FROM screened_quotes
WHERE quote_time IS NOT NULL
GROUP BY 1, 2
