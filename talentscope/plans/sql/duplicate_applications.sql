SELECT application_id, count(*) AS copies FROM applications GROUP BY 1 HAVING count(*) > 1
