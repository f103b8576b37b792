-- Every copy of every matched quote in each scope, with the steps of the daily pick that it survives.
WITH counted AS (
    SELECT runs, step, run_date, m.*, unnest(range(copies)) AS copy
    FROM matched_quotes m
    JOIN quote_scopes ON quote_time BETWEEN first_time AND last_time
),
confident AS (
    SELECT
        *,
        coalesce(confidence >= 8, false) OR (
            NOT tainted
            AND confidence IS NOT DISTINCT FROM first_value(confidence) OVER (
                PARTITION BY runs, step, sec_id, quote_date ORDER BY confidence DESC NULLS FIRST
            )
        ) AS passes_confidence,
        CASE
            WHEN bias IN ('TRADE', 'TRADE CONFIRM') THEN 1
            WHEN bias = 'BWIC COVER' THEN 2
            WHEN bias IN ('BID', 'MARKET', 'BUYER') THEN 3
            WHEN bias IN ('BWIC REO', 'BWIC TALK', 'BWIC') THEN 5
            WHEN bias = 'OFFER' THEN 6
            WHEN bias = 'VALUATION' THEN 7
            ELSE 10
        END AS priority
    FROM counted
),
preferred AS (
    SELECT *, passes_confidence AND priority = min(priority) FILTER (passes_confidence) OVER day AS passes_bias
    FROM confident
    WINDOW day AS (PARTITION BY runs, step, sec_id, quote_date)
),
middles AS (
    SELECT
        runs, step, sec_id, quote_date,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS lower_price,
        list(price ORDER BY price)[count(*) // 2 + 1] AS upper_price
    FROM preferred
    WHERE passes_bias
    GROUP BY ALL
)
SELECT *, passes_bias AND price = lower_price AND price = upper_price AS passes_median
FROM preferred
LEFT JOIN middles USING (runs, step, sec_id, quote_date)
