WITH base AS (SELECT DISTINCT ON (application_id) * FROM applications),
blank AS (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL),
ch AS (SELECT * FROM (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM application_changes)
       WHERE op_norm IN ('update', 'delete') AND application_id IN (SELECT application_id FROM base)),
fd AS (SELECT application_id, min((changed_at, change_id)) AS d FROM ch WHERE op_norm = 'delete' GROUP BY 1),
v AS (SELECT application_id, 0 AS seq, loaded_at AS valid_from, -1::BIGINT AS cid, false AS is_deleted, region,
             CASE WHEN application_id NOT IN (FROM blank) THEN true END AS filled FROM base
      UNION ALL
      SELECT application_id, 1, changed_at, change_id, op_norm = 'delete', region,
             CASE WHEN coalesce(emails, job_title, region, locality, summary, years_experience::VARCHAR, salary::VARCHAR) IS NOT NULL THEN true END
      FROM ch LEFT JOIN fd USING (application_id) WHERE fd.d IS NULL OR (changed_at, change_id) <= fd.d),
hist AS (SELECT application_id, valid_from::TIMESTAMP AS valid_from, (lead(valid_from) OVER w)::TIMESTAMP AS valid_to, is_deleted,
                last(region IGNORE NULLS) OVER w AS region, last(filled IGNORE NULLS) OVER w AS filled
         FROM v WINDOW w AS (PARTITION BY application_id ORDER BY seq, valid_from, cid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
months AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH)) AS m FROM hist),
instants AS (SELECT m AS t FROM months UNION SELECT m + INTERVAL 1 MONTH FROM months),
pool AS (SELECT t, application_id,
                regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') AS raw
         FROM instants JOIN hist ON valid_from <= t AND (valid_to > t OR valid_to IS NULL) AND NOT is_deleted AND filled),
named AS (SELECT t, application_id, array_to_string(list_transform(string_split(raw, ' '), lambda s: upper(s[1]) || lower(s[2:])), ' ') AS region FROM pool),
both_ends AS (SELECT coalesce(o.m, c.m) AS m, o.region AS was, c.region AS now
              FROM (SELECT m, application_id, region FROM months JOIN named ON t = m) o
              FULL JOIN (SELECT m, application_id, region FROM months JOIN named ON t = m + INTERVAL 1 MONTH) c
              ON o.m = c.m AND o.application_id = c.application_id),
sides AS (SELECT m, was AS region, 1 AS opening, 0 AS joined, 0 AS moved_in, (now <> was)::INT AS moved_out, (now IS NULL)::INT AS withdrawn, 0 AS closing FROM both_ends WHERE was IS NOT NULL
          UNION ALL
          SELECT m, now, 0, (was IS NULL)::INT, (now <> was)::INT, 0, 0, 1 FROM both_ends WHERE now IS NOT NULL)
SELECT m::DATE AS month, region, sum(opening)::BIGINT AS opening, coalesce(sum(joined), 0)::BIGINT AS joined, coalesce(sum(moved_in), 0)::BIGINT AS moved_in,
       coalesce(sum(moved_out), 0)::BIGINT AS moved_out, sum(withdrawn)::BIGINT AS withdrawn, sum(closing)::BIGINT AS closing
FROM sides GROUP BY ALL
