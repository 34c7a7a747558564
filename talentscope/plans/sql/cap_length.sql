SELECT application_id,
  CASE WHEN length(full_name) > 34 THEN 'Unknown' ELSE full_name END AS full_name,
  CASE WHEN length(job_title) > 40 THEN 'Unknown' ELSE job_title END AS job_title
FROM applications
