-- One run's new color, numbered.
SELECT
    sec_id,
    row_number() OVER (ORDER BY bias_rank NULLS LAST, quote_date DESC, px DESC, sec_id) AS blotter_position,
    * EXCLUDE (runs, step, sec_id)
FROM run_color
WHERE runs = 'single'
