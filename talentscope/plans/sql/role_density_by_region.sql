WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
l AS (SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(coalesce(job_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS role FROM apps)
SELECT region, role, CAST(CASE grouping(region, role) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  count(*) AS applications FROM l GROUP BY ROLLUP (region, role)
