-- The sheet's wide attribute columns once all rows have arrived.
SELECT * EXCLUDE (collateral_manager) FROM sheet_attributes
