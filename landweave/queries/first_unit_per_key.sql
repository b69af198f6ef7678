SELECT sub_name AS park_name, mng_ag_id AS manager_id, access_typ, unit_id, park_url, label_name, county,
       count(*) OVER same_key AS units
FROM land_unit
WINDOW same_key AS (PARTITION BY sub_name, mng_ag_id, access_typ)
QUALIFY unit_id = min(unit_id) OVER same_key
