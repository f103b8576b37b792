-- The snapshot by manager and rating, with subtotals.
WITH book AS (
    SELECT
        *,
        unnest([0, 1, 2]) AS total_level,
        if(price_bid IS NOT NULL AND current_tranche_balance > 0, current_tranche_balance, NULL) AS balance
    FROM price_snapshot
    LEFT JOIN sheet_attributes USING (sec_id)
)
SELECT
    total_level,
    if(total_level = 2, 'ALL', coalesce(collateral_manager, 'UNKNOWN')) AS manager,
    if(total_level >= 1, 'ALL', coalesce(current_sp_rating, 'UNKNOWN')) AS rating,
    count(*) AS row_count, count(DISTINCT sec_id) AS security_count,
    sum(balance) AS priced_balance, sum(balance * price_bid) / sum(balance) AS weighted_bid
FROM book
GROUP BY ALL
