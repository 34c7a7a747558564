SELECT application_id, CASE WHEN regexp_full_match(coalesce(company_size, ''), '[0-9]+([-+][0-9]*)?') THEN company_size ELSE 'Unknown' END AS company_size FROM applications
