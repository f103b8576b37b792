-- The quote feed with empty text and NaN as null.
-- NaN is recognised by its text because Parquet statistics leave it out, which makes DuckDB skip isnan().
SELECT
    quote_id, confidence, quote_time,
    nullif(COLUMNS('^(message_id|contributor|quote_owner|benchmark_index|price_level|bias)$'), ''),
    nullif(COLUMNS('^(cusip|isin|shelf|series|tranche_class)$'), ''),
    try_cast(replace(COLUMNS('^(price_bid|price_ask|spread_bid|spread_ask|wal)$')::VARCHAR, 'nan', '') AS DOUBLE)
FROM dealer_quotes
