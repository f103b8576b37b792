-- Every close with the latest color up to its day.
SELECT m.sec_id, market_date, mark, quote_date, px, bias, source_name, (market_date - quote_date)::INTEGER AS age_days
FROM mark_moves m
ASOF LEFT JOIN (FROM accepted_color WHERE NOT outlier) a ON a.sec_id = m.sec_id AND market_date >= quote_date
