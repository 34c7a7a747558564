WITH c AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM application_changes)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, op_norm AS op, count(*) AS changes
FROM c WHERE op_norm IN ('update', 'delete') GROUP BY 1, 2
