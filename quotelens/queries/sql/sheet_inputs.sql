-- The saved sheet with empty text and NaN as null, and the tier as a number.
SELECT
    sheet_row, market_date, quote_date, reinv_end_year,
    nullif(COLUMNS('^(sec_id|sector|bias)$'), ''),
    try_cast(replace(COLUMNS('^(new_dm|wal|floater_margin|market_value_oc)$')::VARCHAR, 'nan', '') AS DOUBLE),
    nullif(regexp_extract(manager_tier, '[0-9]\z'), '')::DOUBLE AS tier
FROM analyst_sheet
