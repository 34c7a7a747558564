WITH base AS (SELECT DISTINCT ON (application_id) * FROM applications),
ch AS (SELECT * FROM (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM application_changes)
       WHERE op_norm IN ('update', 'delete') AND application_id IN (SELECT application_id FROM base)),
fd AS (SELECT application_id, min((changed_at, change_id)) AS d FROM ch WHERE op_norm = 'delete' GROUP BY 1),
applied AS (SELECT ch.* FROM ch LEFT JOIN fd USING (application_id) WHERE fd.d IS NULL OR (ch.changed_at, ch.change_id) <= fd.d),
v AS (SELECT application_id, 0 AS seq, loaded_at AS valid_from, -1::BIGINT AS cid, false AS is_deleted, emails, job_title, region, locality, summary, years_experience, salary FROM base
      UNION ALL
      SELECT application_id, 1, changed_at, change_id, op_norm = 'delete', emails, job_title, region, locality, summary, years_experience, salary FROM applied)
SELECT application_id, CAST(row_number() OVER w - 1 AS INTEGER) AS version, valid_from,
  lead(valid_from) OVER w AS valid_to, is_deleted,
  last(emails IGNORE NULLS) OVER w AS emails,
  last(job_title IGNORE NULLS) OVER w AS job_title,
  last(region IGNORE NULLS) OVER w AS region,
  last(locality IGNORE NULLS) OVER w AS locality,
  last(summary IGNORE NULLS) OVER w AS summary,
  last(years_experience IGNORE NULLS) OVER w AS years_experience,
  last(salary IGNORE NULLS) OVER w AS salary
FROM v WINDOW w AS (PARTITION BY application_id ORDER BY seq, valid_from, cid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
