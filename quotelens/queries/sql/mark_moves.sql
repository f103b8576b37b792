-- One close per security and day, with its moves.
WITH best AS (
    SELECT sec_id, market_date, batch, max(price_bid) AS bid FROM approved_prices GROUP BY ALL HAVING bid IS NOT NULL
)
SELECT
    sec_id, market_date, e.bid AS mark,
    lag(market_date) OVER by_day AS previous_date, lag(e.bid) OVER by_day AS previous_mark,
    mark - previous_mark AS day_move, mark - m.bid AS intraday_move
FROM (FROM best WHERE batch = 'EOD') e
LEFT JOIN (FROM best WHERE batch = 'MID') m USING (sec_id, market_date)
WINDOW by_day AS (PARTITION BY sec_id ORDER BY market_date)
