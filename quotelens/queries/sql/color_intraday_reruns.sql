-- The history after three runs on one day.
SELECT * EXCLUDE (runs, step, old_row_no) FROM history_steps WHERE runs = 'intraday' AND step = 3
