-- The accepted color records of each scope.
WITH records AS (
    SELECT
        runs, step, run_date, sec_id, p.quote_date, p.message_id,
        concat(shelf, ' ', series, ' ', tranche_class) AS ticker,
        coalesce(p.price_bid, 0) AS bid, coalesce(p.price_ask, 0) AS ask, p.price AS px,
        if(p.bias IN ('BID', 'MARKET', 'BUYER'), if(ask = 0, 'BID', 'MARKET'), p.bias) AS bias,
        p.contributor AS source_name,
        p.price NOT BETWEEN 10 AND 105 AND sec_id IN (FROM banded_securities) AS outlier
    FROM scoped_picks p
    JOIN clean_quotes USING (quote_id)
    WHERE sec_id IN (SELECT sec_id FROM security_universe WHERE field_name = 'Currency' AND field_value = 'USD')
)
SELECT
    * EXCLUDE (outlier),
    CASE
        WHEN bias = 'TRADE CONFIRM' THEN 1
        WHEN bias = 'BWIC COVER' THEN 2
        WHEN bias IN ('BID', 'MARKET', 'BWIC REO', 'COLOR') THEN 3
        WHEN bias = 'OFFER' THEN 4
        WHEN bias = 'BWIC TALK' THEN 5
        WHEN bias = 'VALUATION' THEN 6
    END AS bias_rank,
    outlier
FROM records
QUALIFY NOT bool_and(outlier) OVER (PARTITION BY runs, step, sec_id)
