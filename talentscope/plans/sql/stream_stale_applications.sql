WITH apps AS (
  SELECT application_id, max(loaded_at) AS loaded_at FROM applications
  WHERE application_id NOT IN (SELECT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
  GROUP BY 1
),
c AS (
  SELECT DISTINCT application_id, changed_at, lower(trim(op)) AS op FROM application_changes WHERE lower(trim(op)) IN ('update', 'delete')
),
quiet AS (
  SELECT application_id, greatest(any_value(loaded_at), max(changed_at)) AS quiet_since
  FROM apps LEFT JOIN c USING (application_id) GROUP BY 1 HAVING count(*) FILTER (WHERE op = 'delete') = 0
),
days AS (
  SELECT application_id, quiet_since, CAST(floor((epoch_us(greatest((SELECT max(received_at) FROM application_changes), (SELECT max(loaded_at) FROM applications)))
    - epoch_us(quiet_since)) / 86400000000) AS INTEGER) AS quiet_days FROM quiet
)
SELECT * FROM days WHERE quiet_days >= 90
