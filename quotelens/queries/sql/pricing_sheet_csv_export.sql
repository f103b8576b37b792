-- What a day-first export of the sheet holds.
SELECT
    sec_id, ticker,
    strftime(COLUMNS('^(market_date|quote_date|last_date)$'), '%d/%m/%Y') AS "\1_text",
    message_id, comment_text, price_bid, new_bid_price, diff
FROM pricing_sheet_job
