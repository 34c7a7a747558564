SELECT a.application_id, (SELECT arg_min(g.category, (g.priority, g.keyword, g.category)) FROM industry_groups g
   WHERE a.industry IS NOT NULL AND a.industry <> '' AND contains(lower(a.industry), lower(g.keyword))) AS category FROM applications a
