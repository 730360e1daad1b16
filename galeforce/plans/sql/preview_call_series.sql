-- after: call_rows
SELECT * FROM series ORDER BY "DATE", "VALUE" NULLS FIRST LIMIT 5
