-- The securities all of whose sectors have a price band.
SELECT sec_id
FROM approved_securities
GROUP BY sec_id
HAVING count(*) = count(*) FILTER (sector IN ('1.0_Mezz', '2.0_Mezz', '2.0_Senior'))
