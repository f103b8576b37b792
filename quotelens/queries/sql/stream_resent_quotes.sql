-- Each distinct quote once.
SELECT DISTINCT * EXCLUDE (quote_id) FROM clean_quotes
