SELECT count(*) AS rows, CAST(50 AS INTEGER) AS columns FROM applications
