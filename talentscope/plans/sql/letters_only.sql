SELECT application_id, lower(regexp_replace(industry, '[^a-zA-Z \t\n\v\f\r]', '', 'g')) AS industry_clean FROM applications
