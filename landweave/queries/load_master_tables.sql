WITH counted AS (
    SELECT 'holding' AS table_name, column_name, filled, (SELECT count(*) FROM holding) AS total_rows
    FROM (SELECT count(COLUMNS(*)) FROM holding) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'land_unit' AS table_name, column_name, filled, (SELECT count(*) FROM land_unit) AS total_rows
    FROM (SELECT count(COLUMNS(*)) FROM land_unit) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'agency' AS table_name, column_name, filled, (SELECT count(*) FROM agency) AS total_rows
    FROM (SELECT count(COLUMNS(*)) FROM agency) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'registry' AS table_name, column_name, filled, (SELECT count(*) FROM registry) AS total_rows
    FROM (SELECT count(COLUMNS(*)) FROM registry) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'park_label' AS table_name, column_name, filled, (SELECT count(*) FROM park_label) AS total_rows
    FROM (SELECT count(COLUMNS(*)) FROM park_label) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary' END AS data_type,
       total_rows, total_rows - filled AS null_rows
FROM counted JOIN information_schema.columns USING (table_name, column_name)
