-- The daily picks outside the price band.
SELECT
    sec_id, quote_date, quote_id, contributor, price, if(price < 10, 'LOW', 'HIGH') AS band_side,
    count(*) FILTER (price BETWEEN 10 AND 105) OVER (PARTITION BY sec_id) AS passing_days,
    passing_days > 0 AS survives
FROM daily_color
JOIN banded_securities USING (sec_id)
QUALIFY price NOT BETWEEN 10 AND 105
