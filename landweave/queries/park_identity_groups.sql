WITH RECURSIVE link AS (
    SELECT a.unit_id AS a, b.unit_id AS b
    FROM land_unit a JOIN land_unit b ON a.sub_name = b.sub_name AND a.mng_ag_id = b.mng_ag_id
    WHERE a.sub_name <> ''
    UNION
    SELECT a.unit_id, b.unit_id
    FROM land_unit a JOIN land_unit b ON a.park_url = b.park_url
    WHERE a.park_url <> ''
), reach AS (
    SELECT unit_id, unit_id AS other FROM land_unit
    UNION
    SELECT unit_id, b FROM reach JOIN link ON a = other
), grouped AS (
    SELECT unit_id, min(other) AS group_id, count(*) AS group_units FROM reach GROUP BY unit_id
), group_key AS (
    SELECT DISTINCT group_id, sub_name, mng_ag_id, access_typ FROM grouped JOIN land_unit USING (unit_id)
)
SELECT *, (SELECT count(*) FROM group_key k WHERE k.group_id = g.group_id) AS group_keys
FROM grouped g
