-- after: clean_rows
, cells AS (
    SELECT year(ORIGIN_DEPARTURE_DATE) AS y, month(ORIGIN_DEPARTURE_DATE) AS mo, day(ORIGIN_DEPARTURE_DATE) AS dd,
           IS_WEATHER_RELATED AS f, sum(coalesce(PFPI_MINUTES, 0.0)) AS v
    FROM clean GROUP BY ALL
), periods AS (SELECT DISTINCT y, mo, dd FROM cells),
flags AS (SELECT DISTINCT f FROM cells)
SELECT p.y || '-' || p.mo || '-' || p.dd AS "DATE", CAST(p.y AS INT) AS "YEAR", CAST(p.mo AS INT) AS "MONTH", CAST(p.dd AS INT) AS "DAY",
       fl.f AS IS_WEATHER_RELATED,
       CASE WHEN fl.f IS NULL THEN 0.0 ELSE coalesce(c.v, 0.0) END AS TOTAL_DELAY_MINUTES
FROM periods p CROSS JOIN flags fl
LEFT JOIN cells c ON c.y = p.y AND c.mo = p.mo AND c.dd = p.dd AND c.f IS NOT DISTINCT FROM fl.f
