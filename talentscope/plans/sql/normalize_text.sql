SELECT application_id, array_to_string(list_transform(string_split(regexp_replace(full_name, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS full_name, array_to_string(list_transform(string_split(regexp_replace(job_title, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS job_title, array_to_string(list_transform(string_split(regexp_replace(sub_role, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS sub_role, array_to_string(list_transform(string_split(regexp_replace(company_name, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS company_name, array_to_string(list_transform(string_split(regexp_replace(locality, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS locality, array_to_string(list_transform(string_split(regexp_replace(region, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(skills, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS skills, array_to_string(list_transform(string_split(regexp_replace(gender, '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS gender FROM applications
