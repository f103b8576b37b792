-- The stored color with empty text and NaN as null.
SELECT
    row_no, quote_date, run_date, bias_rank,
    nullif(COLUMNS('^(sec_id|message_id|comment_text|ticker|bias|source_name)$'), ''),
    try_cast(replace(COLUMNS('^(bid|ask|px)$')::VARCHAR, 'nan', '') AS DOUBLE)
FROM color_history
