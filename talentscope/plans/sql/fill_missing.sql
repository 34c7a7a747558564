SELECT application_id, coalesce(full_name, 'Unknown') AS full_name, coalesce(first_name, 'Unknown') AS first_name, coalesce(middle_initial, 'Unknown') AS middle_initial, coalesce(middle_name, 'Unknown') AS middle_name, coalesce(last_name, 'Unknown') AS last_name, coalesce(industry, 'Unknown') AS industry, coalesce(industry_2, 'Unknown') AS industry_2, coalesce(job_title, 'Unknown') AS job_title, coalesce(job_role, 'Unknown') AS job_role, coalesce(sub_role, 'Unknown') AS sub_role, coalesce(company_name, 'Unknown') AS company_name, coalesce(company_size, 'Unknown') AS company_size, coalesce(company_founded, 'Unknown') AS company_founded, coalesce(company_industry, 'Unknown') AS company_industry, coalesce(company_linkedin_url, 'Unknown') AS company_linkedin_url, coalesce(company_facebook_url, 'Unknown') AS company_facebook_url, coalesce(company_twitter_url, 'Unknown') AS company_twitter_url, coalesce(company_location_name, 'Unknown') AS company_location_name, coalesce(company_location_metro, 'Unknown') AS company_location_metro, coalesce(company_location_address_line_2, 'Unknown') AS company_location_address_line_2, coalesce(company_location_postal_code, 'Unknown') AS company_location_postal_code, coalesce(location, 'Unknown') AS location, coalesce(locality, 'Unknown') AS locality, coalesce(metro, 'Unknown') AS metro, coalesce(region, 'Unknown') AS region, coalesce(street_address, 'Unknown') AS street_address, coalesce(address_line_2, 'Unknown') AS address_line_2, coalesce(postal_code, 'Unknown') AS postal_code, coalesce(emails, 'Unknown') AS emails, coalesce(phone_numbers, 'Unknown') AS phone_numbers, coalesce(mobile, 'Unknown') AS mobile, coalesce(birth_year, 'Unknown') AS birth_year, coalesce(birth_date, 'Unknown') AS birth_date, coalesce(gender, 'Unknown') AS gender, coalesce(facebook_url, 'Unknown') AS facebook_url, coalesce(facebook_username, 'Unknown') AS facebook_username, coalesce(twitter_url, 'Unknown') AS twitter_url, coalesce(twitter_username, 'Unknown') AS twitter_username, coalesce(github_url, 'Unknown') AS github_url, coalesce(github_username, 'Unknown') AS github_username, coalesce(skills, 'Unknown') AS skills, coalesce(interests, 'Unknown') AS interests, coalesce(job_summary, 'Unknown') AS job_summary, coalesce(summary, 'Unknown') AS summary, years_experience, salary, coalesce(last_updated46, 'Unknown') AS last_updated46, coalesce(last_updated55, 'Unknown') AS last_updated55, loaded_at FROM applications
