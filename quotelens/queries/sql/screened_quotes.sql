-- Every quote with the first test that it fails.
SELECT
    *,
    CASE
        WHEN quote_time IS NULL THEN 'NO_TIME'
        WHEN coalesce(quote_owner, 'DEMO') = 'DEMO' THEN 'OWNER'
        WHEN coalesce(contributor, 'DLR9') = 'DLR9' THEN 'CONTRIBUTOR'
        WHEN coalesce(price_bid, price_ask) IS NULL THEN 'NO_PRICE'
    END AS reason
FROM clean_quotes
