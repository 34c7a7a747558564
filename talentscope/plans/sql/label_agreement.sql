WITH l AS (SELECT DISTINCT * FROM industry_labels),
spell AS (SELECT lower(trim(category)) AS m, min(category) AS category FROM
          (SELECT category FROM industry_groups UNION ALL SELECT 'Other') GROUP BY 1),
c AS (SELECT l.application_id, coalesce(s.category, 'Other') AS category, l.labelled_at
      FROM l LEFT JOIN spell s ON lower(trim(l.category)) = s.m),
pc AS (SELECT application_id, category, count(*) AS n, max(labelled_at) AS latest FROM c GROUP BY 1, 2)
SELECT application_id, sum(n)::BIGINT AS labels,
       arg_min(category, (-n, -epoch_us(latest), category)) AS category,
       count(*) = 1 AS agreed
FROM pc GROUP BY application_id
