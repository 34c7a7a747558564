WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
)
SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(job_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS role, count(salary) AS salaried,
  quantile_cont(salary, 0.25)::DOUBLE AS p25, quantile_cont(salary, 0.5)::DOUBLE AS p50, quantile_cont(salary, 0.75)::DOUBLE AS p75
FROM apps GROUP BY 1
