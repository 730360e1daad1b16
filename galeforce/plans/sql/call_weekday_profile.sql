-- after: call_rows

SELECT CAST(isodow(day) AS INT) AS weekday, any_value(strftime(day, '%a')) AS weekday_name, avg(calls) AS mean_calls,
       CAST(count(*) AS INT) AS days
FROM daily GROUP BY isodow(day)
