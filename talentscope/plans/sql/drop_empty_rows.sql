SELECT * FROM applications WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
