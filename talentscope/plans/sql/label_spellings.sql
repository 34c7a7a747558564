WITH RECURSIVE apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
l AS (SELECT field, label, count(*) AS applications FROM (
        SELECT 'region' AS field, array_to_string(list_transform(string_split(regexp_replace(coalesce(region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS label FROM apps UNION ALL SELECT 'job_role', array_to_string(list_transform(string_split(regexp_replace(coalesce(job_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') FROM apps
        UNION ALL SELECT 'sub_role', array_to_string(list_transform(string_split(regexp_replace(coalesce(sub_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') FROM apps) GROUP BY 1, 2),
k AS (SELECT *, lower(regexp_replace(label, '[ \t\n\v\f\r]', '', 'g')) AS plain, list_sort(list_filter(regexp_split_to_array(lower(label), '[ \t\n\v\f\r]+'), lambda w: w <> '')) AS words FROM l),
g AS (SELECT field, plain, sum(applications) AS size, first(label ORDER BY applications DESC, label) AS main FROM k GROUP BY 1, 2),
near AS (SELECT a.field, a.plain, b.plain AS up FROM g a JOIN g b ON a.field = b.field AND a.plain <> b.plain AND b.size >= 10 * a.size
         WHERE damerau_levenshtein(a.plain, b.plain) = 1 OR EXISTS (SELECT 1 FROM k x JOIN k y ON x.words = y.words AND x.field = y.field WHERE x.field = a.field AND x.plain = a.plain AND y.plain = b.plain)
         QUALIFY row_number() OVER (PARTITION BY a.field, a.plain ORDER BY b.size DESC, b.main) = 1),
path AS (SELECT field, plain, plain AS here, 0 AS depth FROM g UNION ALL SELECT path.field, path.plain, near.up, depth + 1 FROM path JOIN near ON near.field = path.field AND near.plain = path.here),
ends AS (SELECT field, plain, arg_max(here, depth) AS last FROM path GROUP BY 1, 2)
SELECT k.field, k.label, k.applications, g.main AS usual FROM k JOIN ends USING (field, plain) JOIN g ON g.field = k.field AND g.plain = ends.last
