WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
l AS (SELECT array_to_string(list_transform(string_split(regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(coalesce(job_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS role, array_to_string(list_transform(string_split(regexp_replace(coalesce(job_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') || ' / ' || array_to_string(list_transform(string_split(regexp_replace(coalesce(sub_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS sub_role,
             CAST(CAST(5 * floor(years_experience / 5) AS INTEGER) AS VARCHAR) AS experience,
             CAST(CAST(10000 + 15000 * floor((salary - 10000) / 15000) AS BIGINT) AS VARCHAR) AS salary,
             array_to_string(list_transform(string_split(regexp_replace(coalesce(gender, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS gender FROM apps),
u AS (SELECT 'region' AS section, region AS label, count(*) AS applications FROM l GROUP BY 2
      UNION ALL SELECT 'role', role, count(*) FROM l GROUP BY 2
      UNION ALL SELECT 'sub_role', sub_role, count(*) FROM l GROUP BY 2
      UNION ALL SELECT 'experience', experience, count(*) FROM l GROUP BY 2
      UNION ALL SELECT 'salary', salary, count(*) FROM l GROUP BY 2
      UNION ALL SELECT 'gender', gender, count(*) FROM l GROUP BY 2)
SELECT section, label, applications, applications / (SELECT count(*) FROM apps) AS share,
  CAST(rank() OVER (PARTITION BY section ORDER BY applications DESC) AS INTEGER) AS rank FROM u
