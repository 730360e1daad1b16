WITH v AS (SELECT * FROM storm_windows WHERE end_date >= start_date),
o AS (
    SELECT *, max(end_date) OVER (ORDER BY start_date, end_date, storm_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v
), n AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 1 THEN 1 ELSE 0 END)
              OVER (ORDER BY start_date, end_date, storm_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o
)
SELECT min(start_date) AS first_day, max(end_date) AS last_day, CAST(datediff('day', min(start_date), max(end_date)) + 1 AS INT) AS days,
       list_sort(list(DISTINCT storm_name)) AS storms
FROM n GROUP BY grp
