SELECT column_name, null_count FROM (UNPIVOT (SELECT count(*) FILTER (WHERE application_id IS NULL) AS application_id, count(*) FILTER (WHERE full_name IS NULL) AS full_name, count(*) FILTER (WHERE first_name IS NULL) AS first_name, count(*) FILTER (WHERE middle_initial IS NULL) AS middle_initial, count(*) FILTER (WHERE middle_name IS NULL) AS middle_name, count(*) FILTER (WHERE last_name IS NULL) AS last_name, count(*) FILTER (WHERE industry IS NULL) AS industry, count(*) FILTER (WHERE industry_2 IS NULL) AS industry_2, count(*) FILTER (WHERE job_title IS NULL) AS job_title, count(*) FILTER (WHERE job_role IS NULL) AS job_role, count(*) FILTER (WHERE sub_role IS NULL) AS sub_role, count(*) FILTER (WHERE company_name IS NULL) AS company_name, count(*) FILTER (WHERE company_size IS NULL) AS company_size, count(*) FILTER (WHERE company_founded IS NULL) AS company_founded, count(*) FILTER (WHERE company_industry IS NULL) AS company_industry, count(*) FILTER (WHERE company_linkedin_url IS NULL) AS company_linkedin_url, count(*) FILTER (WHERE company_facebook_url IS NULL) AS company_facebook_url, count(*) FILTER (WHERE company_twitter_url IS NULL) AS company_twitter_url, count(*) FILTER (WHERE company_location_name IS NULL) AS company_location_name, count(*) FILTER (WHERE company_location_metro IS NULL) AS company_location_metro, count(*) FILTER (WHERE company_location_address_line_2 IS NULL) AS company_location_address_line_2, count(*) FILTER (WHERE company_location_postal_code IS NULL) AS company_location_postal_code, count(*) FILTER (WHERE location IS NULL) AS location, count(*) FILTER (WHERE locality IS NULL) AS locality, count(*) FILTER (WHERE metro IS NULL) AS metro, count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE street_address IS NULL) AS street_address, count(*) FILTER (WHERE address_line_2 IS NULL) AS address_line_2, count(*) FILTER (WHERE postal_code IS NULL) AS postal_code, count(*) FILTER (WHERE emails IS NULL) AS emails, count(*) FILTER (WHERE phone_numbers IS NULL) AS phone_numbers, count(*) FILTER (WHERE mobile IS NULL) AS mobile, count(*) FILTER (WHERE birth_year IS NULL) AS birth_year, count(*) FILTER (WHERE birth_date IS NULL) AS birth_date, count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE facebook_url IS NULL) AS facebook_url, count(*) FILTER (WHERE facebook_username IS NULL) AS facebook_username, count(*) FILTER (WHERE twitter_url IS NULL) AS twitter_url, count(*) FILTER (WHERE twitter_username IS NULL) AS twitter_username, count(*) FILTER (WHERE github_url IS NULL) AS github_url, count(*) FILTER (WHERE github_username IS NULL) AS github_username, count(*) FILTER (WHERE skills IS NULL) AS skills, count(*) FILTER (WHERE interests IS NULL) AS interests, count(*) FILTER (WHERE job_summary IS NULL) AS job_summary, count(*) FILTER (WHERE summary IS NULL) AS summary, count(*) FILTER (WHERE years_experience IS NULL) AS years_experience, count(*) FILTER (WHERE salary IS NULL) AS salary, count(*) FILTER (WHERE last_updated46 IS NULL) AS last_updated46, count(*) FILTER (WHERE last_updated55 IS NULL) AS last_updated55, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at FROM applications) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
