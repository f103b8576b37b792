-- The best of the dealers' last quotes of each security-day.
WITH closing AS (
    SELECT DISTINCT ON (sec_id, quote_date, contributor) *
    FROM matched_quotes
    WHERE bias IN ('BID', 'MARKET', 'BUYER', 'OFFER')
    ORDER BY quote_time DESC, quote_id DESC
)
SELECT
    sec_id, quote_date, count(*) AS dealer_count,
    max(price_bid) FILTER (price_bid > 0) AS best_bid,
    first(contributor ORDER BY price_bid DESC, contributor) FILTER (price_bid > 0) AS bid_dealer,
    min(price_ask) FILTER (price_ask > 0) AS best_ask,
    first(contributor ORDER BY price_ask, contributor) FILTER (price_ask > 0) AS ask_dealer,
    (best_bid > best_ask) IS true AS crossed
FROM closing
GROUP BY sec_id, quote_date
