-- The direction of color in each sector on each day.
WITH moves AS (
    SELECT sec_id, quote_date, px - lag(px) OVER by_day AS move
    FROM accepted_color
    WHERE NOT outlier
    WINDOW by_day AS (PARTITION BY sec_id ORDER BY quote_date)
    QUALIFY quote_date - lag(quote_date) OVER by_day <= 7
)
SELECT
    sector, quote_date,
    count(*) FILTER (move > 0) AS up_count,
    count(*) FILTER (move < 0) AS down_count,
    count(*) FILTER (move = 0) AS flat_count,
    list(move ORDER BY move)[(count(*) + 1) // 2] AS median_move
FROM moves
JOIN security_sectors USING (sec_id)
GROUP BY ALL
