WITH RECURSIVE apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
total AS (SELECT count(*) AS n FROM apps),
s AS (SELECT DISTINCT application_id, skill FROM (SELECT application_id, lower(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS skill
      FROM (SELECT application_id, unnest(regexp_split_to_array(skills, '[,;/]')) AS p FROM apps)) WHERE skill <> ''),
single AS (SELECT skill, count(*) / any_value(n) AS share FROM s, total GROUP BY 1 HAVING count(*) * 100 >= any_value(n)),
held AS (SELECT application_id, list(skill ORDER BY skill) AS skills FROM s WHERE skill IN (SELECT skill FROM single) GROUP BY 1),
sets AS (SELECT application_id, skills, [skill] AS bundle, share AS chance FROM (SELECT *, unnest(skills) AS skill FROM held) JOIN single USING (skill)
         UNION ALL SELECT application_id, skills, list_append(bundle, skill), chance * share FROM (SELECT *, unnest(skills) AS skill FROM sets) JOIN single USING (skill) WHERE skill > bundle[-1]),
c AS (SELECT bundle, any_value(chance) AS chance, count(*) AS applications FROM sets WHERE len(bundle) > 1 GROUP BY 1)
SELECT array_to_string(bundle, ', ') AS bundle, CAST(len(bundle) AS INTEGER) AS size, applications, applications / n AS share,
  applications / n / chance AS lift
FROM c, total WHERE applications * 100 >= n
