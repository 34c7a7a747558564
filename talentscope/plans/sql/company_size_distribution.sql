WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT CASE WHEN regexp_full_match(coalesce(company_size, ''), '[0-9]+([-+][0-9]*)?') THEN company_size ELSE 'Unknown' END AS company_size, count(*) AS applications FROM apps GROUP BY 1)
SELECT company_size, applications, applications / sum(applications) OVER () AS share FROM c
