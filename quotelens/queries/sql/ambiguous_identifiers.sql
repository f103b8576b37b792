-- The identifiers that several securities answer to.
WITH offered AS (
    SELECT 'CUSIP' AS id_kind, cusip AS id_value, sec_id FROM security_aliases
    UNION
    SELECT 'ISIN', isin, sec_id FROM security_aliases
    UNION
    SELECT 'TICKER', shelf || ' ' || series || ' ' || tranche_class, sec_id FROM security_aliases
)
SELECT id_kind, id_value, count(*) AS security_count, list(sec_id ORDER BY sec_id) AS sec_ids
FROM offered
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
