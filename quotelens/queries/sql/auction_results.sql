-- Each last cover against the talk before it.
WITH covers AS (
    SELECT DISTINCT ON (sec_id, quote_date) *
    FROM matched_quotes
    WHERE bias = 'BWIC COVER'
    ORDER BY quote_time DESC, quote_id DESC
)
SELECT
    c.sec_id, c.quote_date, c.quote_id AS cover_quote_id, c.price AS cover_price,
    count(t.price) AS talk_count, min(t.price) AS talk_low, max(t.price) AS talk_high,
    CASE
        WHEN talk_count = 0 THEN 'NO_TALK'
        WHEN cover_price > talk_high THEN 'ABOVE'
        WHEN cover_price < talk_low THEN 'BELOW'
        ELSE 'WITHIN'
    END AS versus_talk
FROM covers c
LEFT JOIN matched_quotes t
    ON t.sec_id = c.sec_id AND t.quote_date = c.quote_date AND t.bias = 'BWIC TALK' AND t.quote_time <= c.quote_time
GROUP BY 1, 2, 3, 4
