-- after: kept_region_rows

, f AS (
    SELECT k.*, EXISTS (SELECT 1 FROM storm_windows s WHERE k.dep_date BETWEEN s.start_date AND s.end_date) AS storm_day FROM kept k
)
SELECT storm_day, count(*) AS rows, count(*) FILTER (WHERE is_cancelled) AS cancelled_rows,
       count(*) FILTER (WHERE is_cancelled) / count(*) AS rate, count(DISTINCT dep_date) AS days
FROM f GROUP BY storm_day
