-- The color records of all days.
SELECT * EXCLUDE (runs, step, run_date) FROM scoped_records WHERE runs = 'all'
