-- The quoted, picked and accepted securities of each sector on each day.
SELECT
    sector, quote_date, count(*) AS universe_count, count(quoted) AS quoted_count, count(d.price) AS picked_count,
    count(a.px) AS accepted_count, accepted_count / universe_count AS coverage
FROM (
    SELECT *, unnest((SELECT list(DISTINCT quote_date) FROM eligible_quotes)) AS quote_date FROM security_sectors
)
LEFT JOIN (SELECT DISTINCT sec_id, quote_date, true AS quoted FROM matched_quotes) USING (sec_id, quote_date)
LEFT JOIN daily_color d USING (sec_id, quote_date)
LEFT JOIN accepted_color a USING (sec_id, quote_date)
GROUP BY sector, quote_date
