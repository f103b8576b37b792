-- The stretches of five or more equal closes, with the color inside them.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sec_id ORDER BY market_date)
            - row_number() OVER (PARTITION BY sec_id, mark ORDER BY market_date) AS stretch
    FROM mark_moves
),
stretches AS (
    SELECT sec_id, min(market_date) AS first_date, max(market_date) AS last_date, mark, count(*) AS mark_days
    FROM numbered
    GROUP BY sec_id, mark, stretch
)
SELECT s.*, count(px) AS color_days, min(px) AS low_px, max(px) AS high_px
FROM stretches s
LEFT JOIN accepted_color a ON a.sec_id = s.sec_id AND NOT outlier AND quote_date BETWEEN first_date AND last_date
WHERE mark_days >= 5
GROUP BY ALL
