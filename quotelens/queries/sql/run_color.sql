-- The new history row that each run has for a security.
SELECT DISTINCT ON (runs, step, sec_id)
    runs, step, sec_id, message_id, quote_date, run_date, NULL::VARCHAR AS comment_text,
    ticker, bid, ask, px, bias, source_name, bias_rank
FROM scoped_records
WHERE runs <> 'all'
ORDER BY bias_rank NULLS LAST, quote_date DESC
