-- Each validated CUSIP or ISIN with each validated ticker of its set.
SELECT id_set, i.id_type, i.id_value AS sec_id, nullif(t.id_value, '') AS ticker
FROM instrument_ids i
JOIN instrument_ids t USING (id_set, validated)
WHERE validated = 'Y' AND i.id_type IN ('CUSIP', 'ISIN') AND i.id_value <> '' AND t.id_type = 'TICKER'
