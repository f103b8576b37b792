-- The security-days without exactly one sound close.
SELECT
    sec_id, sec_id_type, market_date,
    CASE
        WHEN count(batch) = 0 THEN 'ABSENT'
        WHEN count(price_bid + price_ask) < count(batch) THEN 'INCOMPLETE'
        WHEN count(DISTINCT (price_bid, price_ask)) > 1 THEN 'CONFLICT'
        WHEN bool_or(price_bid > price_ask) THEN 'CROSSED'
        WHEN count(batch) > 1 THEN 'REPEATED'
    END AS problem,
    count(batch) AS price_rows
FROM (
    SELECT *, unnest((SELECT list(DISTINCT market_date) FROM prices WHERE batch = 'EOD')) AS market_date
    FROM approved_securities
)
LEFT JOIN (FROM approved_prices WHERE batch = 'EOD') USING (sec_id, sec_id_type, market_date)
GROUP BY ALL
HAVING problem IS NOT NULL
