-- The identifiers that reach themselves, grouped by mutual reach.
WITH RECURSIVE reach (source, target) AS (
    SELECT orig_id, alias_id FROM id_mappings WHERE orig_id <> '' AND alias_id <> ''
    UNION
    SELECT source, alias_id FROM reach JOIN id_mappings ON orig_id = target WHERE alias_id <> ''
)
SELECT there.source AS id_value, min(there.target) AS cycle_id, count(*) AS cycle_size
FROM reach there
JOIN reach back ON (back.source, back.target) = (there.target, there.source)
GROUP BY ALL
