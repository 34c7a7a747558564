WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(gender, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS gender, count(*) AS applications FROM apps GROUP BY 1)
SELECT gender, applications, applications / sum(applications) OVER () AS share,
  CAST(round(100 * applications / sum(applications) OVER ()) AS INTEGER) AS percent FROM c
