-- The history after one run.
SELECT * EXCLUDE (runs, step, old_row_no) FROM history_steps WHERE runs = 'single'
