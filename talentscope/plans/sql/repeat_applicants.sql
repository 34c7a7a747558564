WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
a AS (SELECT application_id, loaded_at, lower(regexp_replace(emails, '\n$', '')) AS email
      FROM apps WHERE regexp_full_match(coalesce(emails, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'))
SELECT email, count(*) AS applications,
       arg_min(application_id, (loaded_at, application_id)) AS first_application_id,
       arg_max(application_id, (loaded_at, application_id)) AS last_application_id
FROM a GROUP BY email HAVING count(*) >= 2
