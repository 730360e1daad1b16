-- after: kept_region_rows

, days AS (
    SELECT dep_date AS day, sum(CASE WHEN in_region THEN m ELSE 0.0 END) AS region, sum(CASE WHEN in_region THEN 0.0 ELSE m END) AS rest
    FROM (SELECT *, CASE WHEN minutes_blank THEN 0.0 ELSE TRY_CAST(pfpi_minutes AS DOUBLE) END AS m FROM flagged
          WHERE NOT bad_code AND dep_date IS NOT NULL AND (minutes_blank OR minutes_plain))
    GROUP BY dep_date
), normal AS (
    SELECT avg(region) AS region, avg(rest) AS rest FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM storm_windows s WHERE d.day BETWEEN s.start_date AND s.end_date)
), storms AS (
    SELECT storm_name, CAST(count(d.day) AS INT) AS storm_days, avg(d.region) / nullif(any_value(n.region), 0) AS region_ratio,
           avg(d.rest) / nullif(any_value(n.rest), 0) AS rest_ratio
    FROM storm_windows s CROSS JOIN normal n LEFT JOIN days d ON d.day BETWEEN s.start_date AND s.end_date GROUP BY storm_name
)
SELECT *, region_ratio / nullif(rest_ratio, 0) AS relative_severity FROM storms
