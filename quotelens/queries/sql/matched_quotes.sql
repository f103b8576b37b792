-- Each usable quote with the securities that it names, counting the alias rows that match.
WITH hits AS (
    SELECT quote_id, a AS alias, 1 AS way FROM eligible_quotes JOIN security_aliases a USING (cusip)
    UNION ALL
    SELECT quote_id, a, 2 FROM eligible_quotes JOIN security_aliases a USING (isin)
    UNION ALL
    SELECT quote_id, a, 3 FROM eligible_quotes JOIN security_aliases a USING (shelf, series, tranche_class)
),
matches AS (
    SELECT
        quote_id, alias.sec_id AS sec_id, count(DISTINCT alias) AS copies,
        ['CUSIP', 'ISIN', 'TICKER'][min(way)] AS matched_by
    FROM hits
    GROUP BY 1, 2
)
SELECT
    matches.*, message_id, contributor, tainted, confidence, bias, price, price_bid, price_ask, quote_time, quote_date
FROM matches
JOIN eligible_quotes USING (quote_id)
