-- The 25 widest gaps between desk price and color in each sector.
WITH widest AS (
    SELECT DISTINCT ON (sector, sec_id) *
    FROM pricing_sheet_backfill
    WHERE market_date = DATE '2024-01-30' AND batch = 'EOD' AND sector IS NOT NULL AND diff IS NOT NULL
    ORDER BY abs(diff) DESC, price_bid DESC, new_bid_price DESC
)
SELECT
    sector, row_number() OVER (PARTITION BY sector ORDER BY abs(diff) DESC, sec_id)::INTEGER AS review_position,
    sec_id, bias, message_id, price_bid, new_bid_price, diff
FROM widest
QUALIFY review_position <= 25
