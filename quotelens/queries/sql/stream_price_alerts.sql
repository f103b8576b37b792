-- The trusted quotes more than two points from the previous close.
SELECT quote_id, sec_id, contributor, bias, price, mark_date, mark, gap
FROM marked_quotes
WHERE NOT tainted AND confidence >= 8 AND abs(gap) > 2
