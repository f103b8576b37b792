-- Every matched quote with the last close before its day.
SELECT q.*, market_date AS mark_date, mark, price - mark AS gap
FROM matched_quotes q
ASOF LEFT JOIN mark_moves m ON m.sec_id = q.sec_id AND quote_date > market_date
