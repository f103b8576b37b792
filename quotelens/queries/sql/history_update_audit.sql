-- What one run does to each stored row.
WITH stored AS (
    SELECT
        *,
        if(sec_id IS NULL, NULL, count(*) OVER (PARTITION BY sec_id)) AS rows_before,
        row_no = min(row_no) OVER (PARTITION BY sec_id) AS is_first
    FROM clean_history
)
SELECT
    row_no, s.sec_id,
    CASE
        WHEN s.sec_id IS NULL THEN 'NO_ID'
        WHEN kept.seq IS NOT NULL THEN 'KEPT'
        WHEN is_first AND rows_before >= 3 AND s.px = n.px AND s.bias_rank = n.bias_rank
            AND s.run_date IN ('2024-01-27', '2024-01-30') THEN 'STALE'
        ELSE 'TRIMMED'
    END AS fate,
    kept.seq AS new_seq, rows_before, n.px AS new_px
FROM stored s
LEFT JOIN market_color n ON n.sec_id = s.sec_id
LEFT JOIN history_steps kept ON kept.runs = 'single' AND kept.old_row_no = row_no
