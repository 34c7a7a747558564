WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT CAST(10000 + 15000 * floor((salary - 10000) / 15000) AS BIGINT) AS band_start, count(*) AS applications FROM apps GROUP BY 1)
SELECT band_start, band_start + 15000 AS band_end, applications, CAST(rank() OVER (ORDER BY applications DESC) AS INTEGER) AS rank FROM c
