SELECT application_id, CASE WHEN regexp_full_match(coalesce(emails, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') THEN emails ELSE 'unknown' END AS email FROM applications
