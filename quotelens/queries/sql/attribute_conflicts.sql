-- The listed fields in which a security has several values.
WITH typed AS (
    SELECT DISTINCT
        sec_id, field_name,
        if(value_type = 'Float', float_value, NULL) AS real_number,
        if(value_type = 'Integer', integer_value, NULL) AS whole_number,
        if(value_type = 'String', string_value, NULL) AS words
    FROM clean_attributes
    JOIN attribute_fields USING (field_name)
)
SELECT
    sec_id, field_name, count(real_number) + count(whole_number) + count(words) AS value_count,
    min(coalesce(real_number, whole_number)) AS low_number, max(coalesce(real_number, whole_number)) AS high_number,
    min(words) AS low_text, max(words) AS high_text
FROM typed
GROUP BY ALL
HAVING value_count > 1
