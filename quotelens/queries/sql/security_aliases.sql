-- The identifier combinations under which each universe security may be quoted.
WITH ids AS (
    SELECT sec_id, alias_id AS id, alias_type AS kind FROM identifier_closure
    UNION
    SELECT sec_id, sec_id, sec_id_type FROM security_universe
),
tickers AS (
    SELECT
        sec_id,
        if(regexp_full_match(field_value, '[A-Za-z0-9]+( [A-Za-z0-9-]+){2}'), split(field_value, ' '), NULL) AS tokens
    FROM security_universe
    WHERE field_name = 'MkTicker'
)
SELECT DISTINCT
    sec_id,
    coalesce(if(kind = 'CUSIP', id, NULL), b.cusip) AS cusip,
    coalesce(if(kind = 'ISIN', id, NULL), nullif(b.isin, '')) AS isin,
    tokens[1] AS shelf, tokens[2] AS series, tokens[3] AS tranche_class
FROM ids
LEFT JOIN tickers USING (sec_id)
LEFT JOIN bond_info b ON b.cusip = sec_id
