SELECT * REPLACE (date_trunc('second', stats_date) AS stats_date)
FROM stats_history
