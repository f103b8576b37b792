-- The pricing sheet under the standard field dictionary.
SELECT
    sec_id, market_date, ticker, sector, comment_text,
    if(bias = 'OFFER', (px - price_ask) + price_bid, px) AS new_bid_price,
    NULL::DOUBLE AS new_dm, price_bid - new_bid_price AS diff,
    bias, quote_date, message_id, source_name, last_color, last_bias, last_date,
    price_bid, price_ask, price_ask - price_bid AS price_width, wal, floater_margin, market_value_oc, oc_cushion,
    collateral_manager_tier AS manager_tier, reinv_end_date AS reinv_end_year,
    coalesce(current_sp_rating, current_fitch_rating, 'NR') AS rating,
    current_tranche_balance * price_bid / 100 AS bid_value
FROM price_snapshot
LEFT JOIN validated_tickers USING (sec_id)
LEFT JOIN sheet_attributes USING (sec_id)
LEFT JOIN current_and_last_color USING (sec_id)
