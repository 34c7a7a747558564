WITH c AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM application_changes),
d AS (SELECT op_norm AS op, epoch(received_at) - epoch(changed_at) AS delay FROM c
      WHERE op_norm IN ('update', 'delete'))
SELECT op, count(*) AS changes,
  quantile_cont(delay, 0.25)::DOUBLE AS p25, quantile_cont(delay, 0.5)::DOUBLE AS p50,
  quantile_cont(delay, 0.75)::DOUBLE AS p75, CAST(max(delay) AS BIGINT) AS max_delay,
  count(*) FILTER (WHERE delay > 86400) AS late
FROM d GROUP BY op
