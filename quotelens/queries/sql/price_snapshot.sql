-- The prices of one date, batch and list of sectors.
FROM approved_prices
WHERE market_date = DATE '2024-01-30' AND batch = 'EOD' AND sector IN ('2.0_Mezz', '2.0_Senior')
