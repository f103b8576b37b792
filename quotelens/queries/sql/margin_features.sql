-- The label and the eight features of every sheet row.
WITH filled AS (
    SELECT
        sheet_row, sec_id, new_dm,
        coalesce(wal, median(wal) OVER ()) AS wal,
        coalesce(floater_margin, median(floater_margin) OVER ()) AS floater_margin,
        coalesce(market_value_oc, median(market_value_oc) OVER ()) AS market_value_oc,
        coalesce(tier, median(tier) OVER ()) AS tier,
        reinv_end_year
    FROM sheet_inputs
)
SELECT
    * EXCLUDE (reinv_end_year),
    market_value_oc - median(market_value_oc) OVER () AS mvocm,
    market_value_oc * floater_margin AS mvocxfm,
    wal * floater_margin AS walxfm,
    coalesce(reinv_end_year - 2024, 0)::DOUBLE AS rev
FROM filled
