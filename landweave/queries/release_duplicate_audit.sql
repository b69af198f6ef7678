WITH superunit AS (
    SELECT sub_name AS park_name, mng_ag_id AS manager_id, access_typ, park_url
    FROM land_unit SEMI JOIN holding USING (unit_id)
    UNION
    SELECT '', 0, '', '' FROM holding ANTI JOIN land_unit USING (unit_id)
)
SELECT count(*) AS "count", park_name, manager_id, access_typ
FROM superunit
GROUP BY ALL
HAVING count(*) > 1
