WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(coalesce(locality, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS locality, count(*) AS applications,
        count(*) FILTER (WHERE years_experience >= 5 AND years_experience < 10) / count(*) AS mid_level_share, median(salary)::DOUBLE AS median_salary FROM apps GROUP BY 1, 2),
sites AS (SELECT * FROM c WHERE median_salary IS NOT NULL AND region <> 'Unknown' AND locality <> 'Unknown')
SELECT * FROM sites a WHERE NOT EXISTS (SELECT 1 FROM sites b
  WHERE b.applications >= a.applications AND b.mid_level_share >= a.mid_level_share AND b.median_salary <= a.median_salary
    AND (b.applications > a.applications OR b.mid_level_share > a.mid_level_share OR b.median_salary < a.median_salary))
