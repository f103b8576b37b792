-- The wide attribute columns that the standard sheet and the manager summary use.
SELECT
    sec_id,
    max(float_value) FILTER (output_name = 'floater_margin') AS floater_margin,
    max(float_value) FILTER (output_name = 'market_value_oc') AS market_value_oc,
    max(float_value) FILTER (output_name = 'oc_cushion') AS oc_cushion,
    max(string_value) FILTER (output_name = 'collateral_manager_tier') AS collateral_manager_tier,
    max(integer_value) FILTER (output_name = 'reinv_end_date') AS reinv_end_date,
    max(string_value) FILTER (output_name = 'current_sp_rating') AS current_sp_rating,
    max(string_value) FILTER (output_name = 'current_fitch_rating') AS current_fitch_rating,
    max(float_value) FILTER (output_name = 'current_tranche_balance') AS current_tranche_balance,
    max(string_value) FILTER (output_name = 'collateral_manager') AS collateral_manager
FROM clean_attributes
LEFT JOIN attribute_fields USING (field_name)
GROUP BY sec_id
