WITH latest AS (
    SELECT * FROM holding_edit
    QUALIFY row_number() OVER (PARTITION BY holding_id ORDER BY edited_at DESC, edit_id DESC) = 1
), parcel AS (
    SELECT 1 AS edition, unit_id FROM holding
    UNION ALL
    SELECT 2, unit_id FROM holding ANTI JOIN latest USING (holding_id)
    UNION ALL
    SELECT 2, unit_id FROM latest WHERE op <> 'delete'
), carried AS (
    SELECT edition, sub_name AS park_name, mng_ag_id AS manager_id, access_typ
    FROM parcel JOIN land_unit USING (unit_id)
    UNION
    SELECT edition, '', 0, '' FROM parcel ANTI JOIN land_unit USING (unit_id)
), after_first AS (
    SELECT suid_nma, park_name, manager_id, access_typ FROM registry
    UNION ALL
    SELECT (SELECT coalesce(max(suid_nma), 0) FROM registry)
               + row_number() OVER (ORDER BY c.park_name NULLS LAST, c.manager_id NULLS LAST, c.access_typ NULLS LAST),
           c.park_name, c.manager_id, c.access_typ
    FROM carried c
    ANTI JOIN registry r
        ON (r.park_name <> c.park_name OR r.manager_id <> c.manager_id OR r.access_typ <> c.access_typ) IS NOT TRUE
    WHERE edition = 1
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT (SELECT coalesce(max(suid_nma), 0) FROM after_first)
               + row_number() OVER (ORDER BY c.park_name NULLS LAST, c.manager_id NULLS LAST, c.access_typ NULLS LAST),
           c.park_name, c.manager_id, c.access_typ
    FROM carried c
    ANTI JOIN after_first r
        ON (r.park_name <> c.park_name OR r.manager_id <> c.manager_id OR r.access_typ <> c.access_typ) IS NOT TRUE
    WHERE edition = 2
), issued AS (
    SELECT 1 AS edition, * FROM after_first
    UNION ALL
    SELECT 2, * FROM after_second
)
SELECT park_name, manager_id, access_typ,
       CASE WHEN max(edition) = 1 THEN 'dropped' WHEN min(edition) = 2 THEN 'added' ELSE 'kept' END AS change,
       min(suid_nma) FILTER (edition = 1) AS first_suid,
       min(suid_nma) FILTER (edition = 2) AS second_suid
FROM carried LEFT JOIN issued USING (edition, park_name, manager_id, access_typ)
GROUP BY park_name, manager_id, access_typ
