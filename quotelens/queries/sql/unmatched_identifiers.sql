-- The spellings that match no security, and whether they would without case and padding.
WITH spellings AS (
    SELECT
        cusip, isin, shelf, series, tranche_class,
        count(*) AS quote_count, count(DISTINCT contributor) AS contributor_count, max(quote_time) AS last_quote_time
    FROM eligible_quotes
    ANTI JOIN matched_quotes USING (quote_id)
    GROUP BY ALL
),
folded AS (
    SELECT
        *,
        nullif(translate(
            trim(COLUMNS('^(cusip|isin|shelf|series|tranche_class)$'), ' '),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), '') AS "folded_\1"
    FROM (SELECT * FROM spellings UNION ALL BY NAME SELECT * FROM security_aliases)
)
SELECT
    cusip, isin, shelf, series, tranche_class, quote_count, contributor_count, last_quote_time,
    EXISTS (
        FROM folded a
        WHERE a.sec_id IS NOT NULL AND (
            a.folded_cusip = q.folded_cusip
            OR a.folded_isin = q.folded_isin
            OR (a.folded_shelf = q.folded_shelf AND a.folded_series = q.folded_series
                AND a.folded_tranche_class = q.folded_tranche_class)
        )
    ) AS near_match
FROM folded q
WHERE sec_id IS NULL
