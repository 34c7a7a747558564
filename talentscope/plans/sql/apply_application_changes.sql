WITH base AS (SELECT DISTINCT ON (application_id) * FROM applications),
ch AS (SELECT * FROM (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM application_changes)
       WHERE op_norm IN ('update', 'delete') AND application_id IN (SELECT application_id FROM base)),
fd AS (SELECT application_id, min((changed_at, change_id)) AS d FROM ch WHERE op_norm = 'delete' GROUP BY 1),
applied AS (SELECT ch.* FROM ch LEFT JOIN fd USING (application_id) WHERE fd.d IS NULL OR (ch.changed_at, ch.change_id) <= fd.d),
st AS (SELECT application_id, bool_or(op_norm = 'delete') AS deleted, max(changed_at) AS last_changed_at,
  arg_max(emails, (changed_at, change_id)) FILTER (WHERE emails IS NOT NULL) AS n_emails,
  arg_max(job_title, (changed_at, change_id)) FILTER (WHERE job_title IS NOT NULL) AS n_job_title,
  arg_max(region, (changed_at, change_id)) FILTER (WHERE region IS NOT NULL) AS n_region,
  arg_max(locality, (changed_at, change_id)) FILTER (WHERE locality IS NOT NULL) AS n_locality,
  arg_max(summary, (changed_at, change_id)) FILTER (WHERE summary IS NOT NULL) AS n_summary,
  arg_max(years_experience, (changed_at, change_id)) FILTER (WHERE years_experience IS NOT NULL) AS n_years_experience,
  arg_max(salary, (changed_at, change_id)) FILTER (WHERE salary IS NOT NULL) AS n_salary
  FROM applied GROUP BY 1)
SELECT b.* REPLACE (coalesce(st.n_emails, b.emails) AS emails, coalesce(st.n_job_title, b.job_title) AS job_title, coalesce(st.n_region, b.region) AS region, coalesce(st.n_locality, b.locality) AS locality, coalesce(st.n_summary, b.summary) AS summary, coalesce(st.n_years_experience, b.years_experience) AS years_experience, coalesce(st.n_salary, b.salary) AS salary), st.last_changed_at
FROM base b LEFT JOIN st USING (application_id)
WHERE NOT coalesce(st.deleted, false)
