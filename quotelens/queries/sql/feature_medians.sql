-- The values, gaps and median of each model input.
WITH inputs AS (
    SELECT ['wal', 'floater_margin', 'market_value_oc', 'tier'] AS names
)
SELECT
    feature, count(value) AS value_count, count(sheet_row) - count(value) AS missing_count,
    median(value) AS median_value
FROM (SELECT unnest(names) AS feature FROM inputs)
LEFT JOIN (
    SELECT sheet_row, unnest((FROM inputs)) AS feature, unnest([wal, floater_margin, market_value_oc, tier]) AS value
    FROM sheet_inputs
) USING (feature)
GROUP BY feature
