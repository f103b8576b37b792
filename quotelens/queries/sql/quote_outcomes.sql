-- The test or step at which each quote ends.
SELECT DISTINCT
    quote_id, s.sec_id,
    CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN s.sec_id IS NULL THEN 'UNMATCHED'
        WHEN NOT passes_confidence THEN 'CONFIDENCE'
        WHEN NOT passes_bias THEN 'BIAS'
        WHEN NOT passes_median THEN 'MEDIAN'
        WHEN d.quote_date IS NULL THEN 'LATER'
        ELSE 'PICKED'
    END AS outcome
FROM screened_quotes
LEFT JOIN (FROM scoped_steps WHERE runs = 'all') s USING (quote_id)
LEFT JOIN daily_color d USING (quote_id, sec_id)
