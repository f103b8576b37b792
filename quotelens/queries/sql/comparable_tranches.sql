-- Each sheet row's five nearest recently quoted securities, by trying them all.
WITH targets AS (
    SELECT * FROM margin_features
    WHERE isfinite(wal) AND isfinite(floater_margin) AND isfinite(market_value_oc) AND isfinite(tier) AND isfinite(rev)
), points AS (
    SELECT
        sheet_row, sec_id, new_dm,
        [
            coalesce(wal / nullif(stddev_pop(wal) OVER (), 0), 0),
            coalesce(floater_margin / nullif(stddev_pop(floater_margin) OVER (), 0), 0),
            coalesce(market_value_oc / nullif(stddev_pop(market_value_oc) OVER (), 0), 0),
            coalesce(tier / nullif(stddev_pop(tier) OVER (), 0), 0),
            coalesce(rev / nullif(stddev_pop(rev) OVER (), 0), 0)
        ] AS point
    FROM targets
), peers AS (
    SELECT points.*
    FROM points
    JOIN (SELECT sheet_row, quote_date FROM analyst_sheet) USING (sheet_row)
    WHERE sec_id IS NOT NULL AND sheet_row IN (SELECT sheet_row FROM margin_training_set)
    QUALIFY row_number() OVER (PARTITION BY sec_id ORDER BY quote_date DESC, sheet_row DESC) = 1
), pairs AS (
    SELECT
        t.sheet_row, t.sec_id, p.sheet_row AS peer_row, p.sec_id AS peer_sec_id, p.new_dm AS peer_dm,
        list_distance(t.point, p.point) AS distance
    FROM points t
    JOIN peers p ON t.sec_id IS DISTINCT FROM p.sec_id
)
SELECT
    sheet_row,
    row_number() OVER (PARTITION BY sheet_row ORDER BY round(distance, 6), peer_row)::INTEGER AS peer_rank,
    * EXCLUDE (sheet_row)
FROM pairs
QUALIFY peer_rank <= 5
