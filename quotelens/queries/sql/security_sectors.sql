-- Each universe sec_id once per sector that it has.
SELECT DISTINCT sec_id, sector FROM security_universe
