-- The daily picks of each scope.
SELECT DISTINCT ON (runs, step, sec_id, quote_date) *
FROM scoped_steps
WHERE passes_median
ORDER BY quote_time, quote_id
