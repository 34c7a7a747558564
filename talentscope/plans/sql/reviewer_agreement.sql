WITH l AS (SELECT DISTINCT * FROM industry_labels),
spell AS (SELECT lower(trim(category)) AS m, min(category) AS category FROM
          (SELECT category FROM industry_groups UNION ALL SELECT 'Other') GROUP BY 1),
c AS (SELECT l.application_id, l.labelled_by, coalesce(s.category, 'Other') AS category
      FROM l LEFT JOIN spell s ON lower(trim(l.category)) = s.m),
o AS (SELECT application_id, count(DISTINCT labelled_by) AS n FROM c GROUP BY 1),
p AS (SELECT application_id, category, count(DISTINCT labelled_by) AS n FROM c GROUP BY 1, 2)
SELECT c.labelled_by, count(*) AS labels, count(*) FILTER (WHERE o.n > 1) AS compared,
  count(*) FILTER (WHERE p.n > 1) AS agreeing,
  count(*) FILTER (WHERE p.n > 1) / nullif(count(*) FILTER (WHERE o.n > 1), 0) AS share
FROM c JOIN o USING (application_id) JOIN p USING (application_id, category) GROUP BY c.labelled_by
