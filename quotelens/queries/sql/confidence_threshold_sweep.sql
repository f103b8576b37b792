-- The daily picks under each confidence threshold, against those under 8.
WITH trials AS (
    SELECT *, unnest([6, 7, 8, 9, 10]) AS min_confidence FROM scoped_steps WHERE runs = 'all'
),
confident AS (
    FROM trials
    QUALIFY confidence >= min_confidence OR (
        NOT tainted AND rank() OVER (PARTITION BY sec_id, quote_date ORDER BY confidence DESC NULLS FIRST) = 1
    )
),
picks AS (
    SELECT min_confidence, sec_id, quote_date, list(price ORDER BY price)[(count(*) + 1) // 2] AS picked
    FROM (FROM confident QUALIFY priority = min(priority) OVER (PARTITION BY min_confidence, sec_id, quote_date))
    GROUP BY ALL
    HAVING picked = list(price ORDER BY price)[count(*) // 2 + 1]
)
SELECT
    min_confidence,
    count(picked) AS picked_days,
    count(picked) - count(usual.price) AS gained_days,
    (SELECT count(*) FROM daily_color) - count(usual.price) AS lost_days,
    count(*) FILTER (picked <> usual.price) AS repriced_days
FROM (SELECT unnest([6, 7, 8, 9, 10]) AS min_confidence)
LEFT JOIN picks USING (min_confidence)
LEFT JOIN daily_color usual USING (sec_id, quote_date)
GROUP BY min_confidence
