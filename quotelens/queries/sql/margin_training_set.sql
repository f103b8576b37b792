-- The recently quoted, labelled rows with their weights.
SELECT
    sheet_row, f.sec_id, if(bias IN ('TRADE CONFIRM', 'BWIC COVER'), 2, 1) AS row_weight,
    f.* EXCLUDE (sheet_row, sec_id)
FROM margin_features f
JOIN (SELECT sheet_row, quote_date, bias FROM analyst_sheet) USING (sheet_row)
WHERE quote_date > DATE '2024-01-23'
    AND bias IN ('BID', 'TRADE CONFIRM', 'BWIC COVER', 'BWIC REO', 'MARKET')
    AND new_dm + tier + mvocxfm + walxfm IS NOT NULL
