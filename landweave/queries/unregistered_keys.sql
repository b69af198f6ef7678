WITH candidate AS (
    SELECT sub_name AS park_name, mng_ag_id AS manager_id, access_typ, count(*) AS units
    FROM land_unit
    GROUP BY ALL
)
SELECT c.*
FROM candidate c
ANTI JOIN registry r
    ON (r.park_name <> c.park_name OR r.manager_id <> c.manager_id OR r.access_typ <> c.access_typ) IS NOT TRUE
