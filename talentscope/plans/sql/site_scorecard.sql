WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region, count(*) AS applications,
             count(*) FILTER (WHERE years_experience >= 5 AND years_experience < 10) AS mid_level,
             median(salary)::DOUBLE AS median_salary FROM apps GROUP BY 1)
SELECT region, applications, applications / sum(applications) OVER () AS share, mid_level, median_salary,
  CAST(rank() OVER (ORDER BY applications DESC) AS INTEGER) AS rank FROM c
