-- Every price row with the color of its own date.
SELECT
    p.sec_id, sec_id_type, market_date, batch, sector, price_bid, price_ask, c.message_id, c.bias,
    if(c.bias = 'OFFER', (c.px - price_ask) + price_bid, c.px) AS new_bid_price, price_bid - new_bid_price AS diff,
    o.px AS last_color, o.bias AS last_bias, o.run_date AS last_date
FROM approved_prices p
LEFT JOIN LATERAL (
    FROM clean_history h WHERE h.sec_id = p.sec_id AND run_date = market_date ORDER BY row_no LIMIT 1
) c ON true
LEFT JOIN LATERAL (
    FROM clean_history h WHERE h.sec_id = p.sec_id AND run_date IS DISTINCT FROM market_date ORDER BY row_no LIMIT 1
) o ON true
