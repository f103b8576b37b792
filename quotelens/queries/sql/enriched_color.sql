-- Each daily pick in full, once per rating and currency of its security.
SELECT DISTINCT
    d.sec_id, d.quote_date, coalesce(r.field_value, '100') AS orig_best_rating, c.field_value AS currency,
    quote_id, q.message_id, cusip, isin, concat(shelf, ' ', series, ' ', tranche_class) AS ticker,
    if(q.bias IN ('MARKET', 'BUYER'), 'BID', q.bias) AS bias,
    q.price, spread_bid, spread_ask, benchmark_index, wal, price_level, q.contributor, quote_owner, q.confidence
FROM daily_color d
JOIN eligible_quotes q USING (quote_id)
LEFT JOIN (FROM security_universe WHERE field_name = 'OriginalBestRatingScore') r USING (sec_id)
LEFT JOIN (FROM security_universe WHERE field_name = 'Currency') c USING (sec_id)
