WITH entry AS (
    SELECT suid_nma, park_name, manager_id, access_typ,
           coalesce((SELECT min(o.suid_nma) FROM registry o
                     WHERE o.park_name = r.park_name AND o.manager_id = r.manager_id
                       AND o.access_typ = r.access_typ), suid_nma) AS first_suid,
           (SELECT count(*) FROM land_unit u
            WHERE u.sub_name = r.park_name AND u.mng_ag_id = r.manager_id
              AND u.access_typ = r.access_typ) AS units
    FROM registry r
)
SELECT *,
       CASE WHEN park_name IS NULL OR manager_id IS NULL OR access_typ IS NULL THEN 'incomplete'
            WHEN first_suid <> suid_nma THEN 'second_id'
            WHEN units = 0 THEN 'unused'
            ELSE 'ok' END AS finding
FROM entry
