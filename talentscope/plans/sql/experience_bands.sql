WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT CAST(5 * floor(years_experience / 5) AS INTEGER) AS band_start, count(*) AS applications,
             min(years_experience) AS min_years, max(years_experience) AS max_years FROM apps GROUP BY 1)
SELECT band_start, band_start + 5 AS band_end, applications, min_years, max_years, CAST(rank() OVER (ORDER BY applications DESC) AS INTEGER) AS rank FROM c
