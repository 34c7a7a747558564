SELECT * EXCLUDE (reasons) FROM (SELECT *, CASE WHEN application_id IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL) THEN ['blank'] ELSE list_filter([
    CASE WHEN emails IS NOT NULL AND NOT regexp_full_match(coalesce(emails, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') THEN 'email' END,
    CASE WHEN company_size IS NOT NULL AND NOT regexp_full_match(coalesce(company_size, ''), '[0-9]+([-+][0-9]*)?') THEN 'company_size' END,
    CASE WHEN company_founded IS NOT NULL AND NOT regexp_full_match(coalesce(company_founded, ''), '[0-9]{4}') THEN 'company_founded' END,
    CASE WHEN length(array_to_string(list_transform(string_split(regexp_replace(full_name, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')) > 34 THEN 'full_name_length' END,
    CASE WHEN length(array_to_string(list_transform(string_split(regexp_replace(job_title, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')) > 40 THEN 'job_title_length' END], lambda x: x IS NOT NULL) END AS reasons FROM applications) WHERE len(reasons) = 0
