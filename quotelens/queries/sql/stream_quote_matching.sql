-- The matches once all quotes have arrived.
SELECT quote_id, sec_id, copies, matched_by, contributor, bias, price, quote_date FROM matched_quotes
