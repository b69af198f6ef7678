WITH latest AS (
    SELECT * FROM holding_edit
    QUALIFY row_number() OVER (PARTITION BY holding_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT holding_id, unit_id, cff, wkb_geometry, edit_id AS last_edit_id, edited_at FROM latest WHERE op <> 'delete'
UNION ALL
SELECT holding_id, unit_id, cff, wkb_geometry, NULL, NULL FROM holding ANTI JOIN latest USING (holding_id)
