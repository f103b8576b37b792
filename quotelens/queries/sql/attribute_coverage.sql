-- The usable, misplaced and mistyped rows of each field.
WITH checked AS (
    SELECT
        *,
        value_type IS NOT NULL AS listed,
        CASE value_type
            WHEN 'Float' THEN float_value IS NOT NULL
            WHEN 'Integer' THEN integer_value IS NOT NULL
            WHEN 'String' THEN string_value IS NOT NULL
        END AS usable,
        float_value IS NOT NULL OR integer_value IS NOT NULL OR string_value IS NOT NULL AS filled
    FROM clean_attributes
    FULL JOIN attribute_fields USING (field_name)
)
SELECT
    field_name, listed, count(sec_id) AS row_count, count(DISTINCT sec_id) AS security_count,
    if(listed, count(*) FILTER (usable), NULL) AS usable_rows,
    if(listed, count(*) FILTER (filled AND NOT usable), NULL) AS misplaced_rows,
    if(listed, count(sec_id) FILTER (field_type IS DISTINCT FROM value_type), NULL) AS mistyped_rows
FROM checked
GROUP BY field_name, listed
