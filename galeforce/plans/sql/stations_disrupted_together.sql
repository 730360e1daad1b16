-- after: kept_region_rows

, days AS (
    SELECT DISTINCT CAST(s_num AS INT) AS station, dep_date FROM kept WHERE is_weather_related AND s_num BETWEEN 84208 AND 85739
), counts AS (
    SELECT station, count(*) AS n FROM days GROUP BY station
), pairs AS (
    SELECT a.station AS station_a, b.station AS station_b, count(*) AS shared_days
    FROM days a JOIN days b ON a.dep_date = b.dep_date AND a.station < b.station GROUP BY a.station, b.station
)
SELECT station_a, station_b, ca.n AS days_a, cb.n AS days_b, shared_days, shared_days / (ca.n + cb.n - shared_days) AS overlap
FROM pairs JOIN counts ca ON ca.station = station_a JOIN counts cb ON cb.station = station_b
