-- Each security's auction quotes, parted at silences of more than two hours.
WITH spaced AS (
    SELECT *, quote_time - lag(quote_time) OVER (PARTITION BY sec_id ORDER BY quote_time) AS silence
    FROM matched_quotes
    WHERE bias IN ('BWIC', 'BWIC TALK', 'BWIC COVER', 'BWIC REO')
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 2 HOUR) OVER (PARTITION BY sec_id ORDER BY quote_time) AS session
    FROM spaced
)
SELECT
    sec_id, min(quote_time) AS first_time, max(quote_time) AS last_time, count(*) AS quote_count,
    count(*) FILTER (bias = 'BWIC TALK') AS talk_count,
    last(price ORDER BY quote_time, quote_id) FILTER (bias = 'BWIC COVER') AS cover_price
FROM numbered
GROUP BY sec_id, session
