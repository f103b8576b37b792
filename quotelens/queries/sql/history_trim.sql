-- The first three rows of each security in retention order.
SELECT
    sec_id,
    row_number() OVER (
        PARTITION BY sec_id ORDER BY run_date DESC NULLS LAST, bias_rank NULLS LAST, quote_date DESC NULLS LAST, row_no
    )::INTEGER AS seq,
    message_id, quote_date, run_date, comment_text, ticker, bid, ask, px, bias, source_name, bias_rank,
    count(*) OVER (PARTITION BY sec_id) AS rows_before
FROM clean_history
WHERE sec_id IS NOT NULL
QUALIFY seq <= 3
