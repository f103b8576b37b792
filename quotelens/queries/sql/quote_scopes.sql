-- The stretches of the feed that color is picked from: all of it, and what each run of three series of runs sees.
FROM (
    VALUES
        ('all', 1, NULL::DATE, TIMESTAMP '-infinity', TIMESTAMP 'infinity'),
        ('single', 1, '2024-01-30', '2024-01-27', '2024-01-31'),
        ('intraday', 1, '2024-01-30', '2024-01-27', '2024-01-30 10:00'),
        ('intraday', 2, '2024-01-30', '2024-01-27', '2024-01-30 14:00'),
        ('intraday', 3, '2024-01-30', '2024-01-27', '2024-01-31')
) AS fixed (runs, step, run_date, first_time, last_time)
UNION ALL
SELECT 'rebuild', row_number() OVER (ORDER BY day), day::DATE, day - INTERVAL 3 DAY, day + INTERVAL 1 DAY
FROM generate_series(TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) AS days (day)
WHERE isodow(day) <= 5
