-- The securities that may receive color, with their descriptive attributes as text.
SELECT
    s.sec_id, s.sec_id_type, s.sector, a.field_name,
    CASE a.field_type WHEN 'String' THEN a.string_value WHEN 'Integer' THEN a.integer_value::VARCHAR END AS field_value
FROM approved_securities s
LEFT JOIN clean_attributes a
    ON (a.sec_id, a.sec_id_type) = (s.sec_id, s.sec_id_type)
    AND a.field_name IN ('DealType', 'Currency', 'OriginalBestRatingScore', 'MkTicker')
WHERE s.sector NOT IN ('All', 'CDO', 'CDO_Flat', 'TruPS', 'CRT')
