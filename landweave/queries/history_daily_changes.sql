WITH daily AS (
    SELECT stats_date::DATE AS "day", figure, first(amount ORDER BY stats_date DESC, amount DESC) AS "value"
    FROM stats_history UNPIVOT (amount FOR figure IN (COLUMNS(* EXCLUDE (stats_date))))
    WHERE stats_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       lag("day") OVER series AS previous_day,
       "value" - lag("value") OVER series AS change,
       coalesce(10 * abs("value"::HUGEINT - lag("value") OVER series) > abs(lag("value") OVER series), false) AS suspect
FROM daily
WINDOW series AS (PARTITION BY figure ORDER BY "day")
