SELECT application_id, CASE WHEN regexp_full_match(coalesce(company_founded, ''), '[0-9]{4}') THEN company_founded ELSE 'Unknown' END AS company_founded FROM applications
