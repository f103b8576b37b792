-- The history after each step of each series of runs. old_row_no follows a row of the input history.
WITH RECURSIVE states AS (
    SELECT runs, 0 AS step, row_no AS seq, row_no AS old_row_no, h.* EXCLUDE (row_no)
    FROM (SELECT unnest(['single', 'intraday', 'rebuild']) AS runs)
    LEFT JOIN clean_history h ON runs <> 'rebuild' AND sec_id IS NOT NULL
    UNION ALL (
        WITH merged AS (
            SELECT * REPLACE (step + 1 AS step) FROM states
            UNION ALL BY NAME
            SELECT *, 0 AS seq, true AS is_new FROM run_color WHERE (runs, step - 1) IN (SELECT runs, step FROM states)
        ),
        judged AS (
            SELECT
                *,
                is_new IS NULL
                    AND seq = min(seq) FILTER (is_new IS NULL) OVER security
                    AND count(*) FILTER (is_new IS NULL) OVER security >= 3
                    AND px = max(px) FILTER (is_new) OVER security
                    AND bias_rank = max(bias_rank) FILTER (is_new) OVER security
                    AND max(run_date) FILTER (is_new) OVER security - run_date IN (0, 3) AS stale
            FROM merged
            SEMI JOIN quote_scopes USING (runs, step)
            WINDOW security AS (PARTITION BY runs, sec_id)
        )
        SELECT * EXCLUDE (is_new, stale) REPLACE (row_number() OVER retention AS seq)
        FROM judged
        WHERE stale IS NOT true
        WINDOW retention AS (
            PARTITION BY runs, sec_id
            ORDER BY run_date DESC NULLS LAST, bias_rank NULLS LAST, quote_date DESC NULLS LAST, is_new NULLS LAST, seq
        )
        QUALIFY row_number() OVER retention <= 3
    )
)
SELECT
    runs, step, old_row_no, sec_id, seq::INTEGER AS seq, message_id, quote_date, run_date, comment_text,
    ticker, bid, ask, px, bias, source_name, bias_rank
FROM states
WHERE step > 0 AND sec_id IS NOT NULL
