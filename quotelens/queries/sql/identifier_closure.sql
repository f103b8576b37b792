-- Every mapping that ends a path from a universe security.
WITH RECURSIVE paths (sec_id, visited) AS (
    SELECT DISTINCT sec_id, [sec_id] FROM security_universe
    UNION
    SELECT sec_id, list_append(visited, alias_id)
    FROM paths
    JOIN id_mappings ON orig_id = visited[-1]
    WHERE alias_id <> '' AND NOT list_contains(visited, alias_id)
)
SELECT
    sec_id, nullif(alias_id, '') AS alias_id, nullif(alias_type, '') AS alias_type, min(len(visited))::INTEGER AS hops
FROM paths
JOIN id_mappings ON orig_id = visited[-1]
GROUP BY ALL
