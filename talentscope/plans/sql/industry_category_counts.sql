WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
c AS (SELECT (SELECT arg_min(g.category, (g.priority, g.keyword, g.category)) FROM industry_groups g
   WHERE apps.industry IS NOT NULL AND apps.industry <> '' AND contains(lower(apps.industry), lower(g.keyword))) AS category FROM apps)
SELECT category, count(*) AS applications, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY category
