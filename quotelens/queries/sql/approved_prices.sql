-- The price rows of approved securities.
SELECT
    sec_id, sec_id_type, sector, market_date, nullif(batch, '') AS batch,
    try_cast(replace(COLUMNS('^(price_bid|price_ask|wal)$')::VARCHAR, 'nan', '') AS DOUBLE)
FROM prices
JOIN approved_securities USING (sec_id, sec_id_type)
