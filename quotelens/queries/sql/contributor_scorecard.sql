-- Each dealer's quotes, matches, picks and distance from the others.
WITH gaps AS (
    SELECT m.contributor, abs(m.price - d.price) AS gap
    FROM matched_quotes m
    JOIN daily_color d USING (sec_id, quote_date)
    WHERE m.contributor <> d.contributor
)
SELECT
    e.*,
    (SELECT count(DISTINCT quote_id) FROM matched_quotes WHERE contributor = e.contributor) AS matched_count,
    (SELECT count(*) FROM daily_color WHERE contributor = e.contributor) AS picked_count,
    (SELECT count(*) FROM gaps WHERE contributor = e.contributor) AS compared_count,
    (SELECT median(gap) FROM gaps WHERE contributor = e.contributor) AS median_gap
FROM (SELECT contributor, count(*) AS quote_count FROM eligible_quotes GROUP BY contributor) e
