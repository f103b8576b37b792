-- The attribute store with empty text and NaN as null.
SELECT * REPLACE (
    nullif(string_value, '') AS string_value,
    try_cast(replace(float_value::VARCHAR, 'nan', '') AS DOUBLE) AS float_value
)
FROM security_attributes
