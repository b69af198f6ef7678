WITH unit AS (
    SELECT *, (SELECT count(*) FROM holding h WHERE h.unit_id = u.unit_id) AS holdings
    FROM land_unit u
)
SELECT 'holding_without_unit' AS problem, holding_id AS row_id, unit_id AS ref_id, 1::BIGINT AS holdings
FROM holding ANTI JOIN land_unit USING (unit_id)
UNION ALL
SELECT 'unit_without_owner', unit_id, agncy_id, holdings
FROM unit ANTI JOIN agency USING (agncy_id)
UNION ALL
SELECT 'unit_without_manager', unit_id, mng_ag_id, holdings
FROM unit ANTI JOIN agency a ON a.agncy_id = mng_ag_id
UNION ALL
SELECT 'registry_without_manager', suid_nma, manager_id, NULL
FROM registry ANTI JOIN agency ON agncy_id = manager_id
UNION ALL
SELECT 'unit_without_holdings', unit_id, NULL, holdings
FROM unit WHERE holdings = 0
