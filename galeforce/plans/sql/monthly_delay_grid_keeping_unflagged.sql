-- after: clean_rows
, cells AS (
    SELECT year(ORIGIN_DEPARTURE_DATE) AS y, month(ORIGIN_DEPARTURE_DATE) AS mo, 
           IS_WEATHER_RELATED AS f, sum(coalesce(PFPI_MINUTES, 0.0)) AS v
    FROM clean GROUP BY ALL
), periods AS (SELECT DISTINCT y, mo FROM cells),
flags AS (SELECT DISTINCT f FROM cells)
SELECT p.y || '-' || p.mo AS "DATE", CAST(p.y AS INT) AS "YEAR", CAST(p.mo AS INT) AS "MONTH",
       fl.f AS IS_WEATHER_RELATED,
       coalesce(c.v, 0.0) AS TOTAL_DELAY_MINUTES
FROM periods p CROSS JOIN flags fl
LEFT JOIN cells c ON c.y = p.y AND c.mo = p.mo AND c.f IS NOT DISTINCT FROM fl.f
