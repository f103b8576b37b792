-- Every identifier with all those that it is linked to in either direction.
WITH RECURSIVE pairs AS (
    SELECT orig_id AS one, alias_id AS other FROM id_mappings
    UNION
    SELECT cusip, isin FROM bond_info
    UNION
    SELECT sec_id, NULL FROM securities
),
links AS (
    SELECT one, other FROM pairs UNION SELECT other, one FROM pairs
),
relatives (id_value, relative) AS (
    SELECT one, one FROM links WHERE one <> ''
    UNION
    SELECT id_value, other FROM relatives JOIN links ON one = relative WHERE other <> ''
)
SELECT
    id_value, min(relative) AS family_id, count(*) AS family_size,
    count(*) FILTER (relative IN (SELECT sec_id FROM securities)) AS master_count
FROM relatives
GROUP BY id_value
