-- The usable quotes with their defaults.
SELECT
    * EXCLUDE (reason) REPLACE (coalesce(bias, if(price_bid IS NULL, 'OFFER', 'BID')) AS bias),
    quote_time::DATE AS quote_date,
    coalesce(price_bid, price_ask) AS price,
    contributor IN ('DLR1', 'DLR2') AS tainted
FROM screened_quotes
WHERE reason IS NULL
