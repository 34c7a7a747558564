WITH b AS (SELECT count(*) AS n FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
SELECT (SELECT count(*) FROM applications) AS rows_before, b.n AS blank_rows,
       (SELECT count(*) FROM applications) - b.n AS rows_after,
       CAST(50 AS INTEGER) AS columns_before, CAST(25 AS INTEGER) AS columns_removed,
       CAST(25 AS INTEGER) AS columns_after
FROM b
