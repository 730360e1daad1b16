-- after: call_rows
SELECT * FROM series
