-- The securities that the desk prices.
SELECT sec_id, sec_id_type, nullif(sector, '') AS sector
FROM securities
WHERE sec_type = 'CLO' AND status = 'Approved'
