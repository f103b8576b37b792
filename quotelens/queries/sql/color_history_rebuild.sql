-- The history after a run on each of 13 business days, starting from nothing.
SELECT * EXCLUDE (runs, step, old_row_no) FROM history_steps WHERE runs = 'rebuild' AND step = 13
