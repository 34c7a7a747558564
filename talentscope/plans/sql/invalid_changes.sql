WITH c AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM application_changes),
r AS (SELECT change_id, application_id, list_filter([
    CASE WHEN op IS NULL OR op_norm NOT IN ('update', 'delete') THEN 'bad_op' END,
    CASE WHEN application_id NOT IN (SELECT application_id FROM applications) THEN 'unknown_application' END,
    CASE WHEN op_norm = 'update' AND emails IS NULL AND job_title IS NULL AND region IS NULL AND locality IS NULL AND summary IS NULL AND years_experience IS NULL AND salary IS NULL THEN 'empty_update' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT change_id, application_id, reasons FROM r WHERE len(reasons) > 0
