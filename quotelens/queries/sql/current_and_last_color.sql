-- Each security's first row of the pricing date and its first other row.
WITH heads AS (
    SELECT DISTINCT ON (sec_id, is_current) *, run_date IS NOT DISTINCT FROM DATE '2024-01-30' AS is_current
    FROM clean_history
    WHERE sec_id IS NOT NULL
    ORDER BY row_no
)
SELECT
    sec_id, c.comment_text, c.px, c.message_id, c.bias, c.source_name, c.run_date AS quote_date,
    o.px AS last_color, o.bias AS last_bias, o.run_date AS last_date
FROM (FROM heads WHERE is_current) c
FULL JOIN (FROM heads WHERE NOT is_current) o USING (sec_id)
