SELECT application_id, list_filter(regexp_split_to_array(lower(regexp_replace(industry, '[^a-zA-Z \t\n\v\f\r]', '', 'g')), '[ \t\n\v\f\r]+'), lambda t: t <> '') AS tokens FROM applications
