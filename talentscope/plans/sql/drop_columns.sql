SELECT application_id, full_name, first_name, last_name, industry, job_title, job_role, sub_role, company_name, company_size, company_founded, company_location_name, location, locality, region, emails, gender, skills, job_summary, summary, years_experience, salary, last_updated46, last_updated55, loaded_at FROM applications
