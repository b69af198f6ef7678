SELECT u.unit_id, u.sub_name, u.label_name AS old_label,
       CASE WHEN p.sub_name IS NULL THEN u.label_name ELSE p.label_name END AS label_name,
       p.sub_name IS NOT NULL AS "matched"
FROM land_unit u
LEFT JOIN (SELECT sub_name, min(label_name) AS label_name FROM park_label GROUP BY sub_name) p
    ON p.sub_name = u.sub_name
