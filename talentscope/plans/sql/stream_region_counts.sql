WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
)
SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region, count(*) AS applications FROM apps GROUP BY 1
