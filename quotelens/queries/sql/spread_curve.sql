-- Spread quartiles per week, rating and average life.
SELECT
    date_trunc('week', quote_date)::DATE AS week_start, orig_best_rating, least(floor(wal), 10)::INTEGER AS wal_years,
    count(*) AS color_count,
    quantile_cont(spread_bid, 0.25) AS spread_p25,
    quantile_cont(spread_bid, 0.5) AS spread_p50,
    quantile_cont(spread_bid, 0.75) AS spread_p75
FROM enriched_color
WHERE currency = 'USD' AND spread_bid IS NOT NULL AND wal >= 0
GROUP BY ALL
