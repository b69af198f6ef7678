SELECT edited_at::DATE AS "day", county, op,
       count(*) AS edits,
       count(DISTINCT holding_id) AS holdings,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late_edits,
       max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM holding_edit) LEFT JOIN land_unit USING (unit_id)
GROUP BY ALL
