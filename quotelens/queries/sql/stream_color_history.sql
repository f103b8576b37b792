-- The history once all quotes have arrived.
FROM color_job
