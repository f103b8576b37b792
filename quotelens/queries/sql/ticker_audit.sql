-- One finding per security on its master ticker.
WITH master AS (
    SELECT
        sec_id,
        count(DISTINCT field_value) FILTER (field_name = 'MkTicker') AS ticker_count,
        max(field_value) FILTER (field_name = 'MkTicker') AS master_ticker
    FROM security_universe
    GROUP BY sec_id
),
confirmed AS (
    SELECT sec_id, list(ticker) AS tickers FROM validated_tickers WHERE ticker IS NOT NULL GROUP BY sec_id
)
SELECT
    master.*,
    CASE
        WHEN ticker_count = 0 THEN 'MISSING'
        WHEN ticker_count > 1 THEN 'CONFLICT'
        WHEN NOT regexp_full_match(master_ticker, '[A-Za-z0-9]+( [A-Za-z0-9-]+){2}') THEN 'UNSPLITTABLE'
        WHEN tickers IS NULL THEN 'UNCONFIRMED'
        WHEN NOT list_contains(tickers, master_ticker) THEN 'DIFFERS'
        ELSE 'OK'
    END AS finding
FROM master
LEFT JOIN confirmed USING (sec_id)
