WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
s AS (SELECT DISTINCT application_id, lower(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS skill
      FROM (SELECT application_id, unnest(regexp_split_to_array(skills, '[,;/]')) AS p FROM apps)),
c AS (SELECT skill, count(*) AS applications FROM s WHERE skill <> '' GROUP BY skill)
SELECT skill, applications, CAST(row_number() OVER (ORDER BY applications DESC, skill) AS INTEGER) AS rank
FROM c QUALIFY rank <= 20
