WITH candidate AS (
    SELECT sub_name AS park_name, mng_ag_id AS manager_id, access_typ
    FROM land_unit SEMI JOIN holding USING (unit_id)
    UNION
    SELECT '', 0, '' FROM holding ANTI JOIN land_unit USING (unit_id)
)
SELECT *, false AS is_new FROM registry
UNION ALL
SELECT (SELECT coalesce(max(suid_nma), 0) FROM registry)
           + row_number() OVER (ORDER BY c.park_name NULLS LAST, c.manager_id NULLS LAST, c.access_typ NULLS LAST),
       c.*, NULL, true
FROM candidate c
ANTI JOIN registry r
    ON (r.park_name <> c.park_name OR r.manager_id <> c.manager_id OR r.access_typ <> c.access_typ) IS NOT TRUE
