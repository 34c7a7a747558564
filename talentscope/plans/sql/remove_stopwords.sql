SELECT application_id, coalesce(list_filter(list_filter(regexp_split_to_array(lower(regexp_replace(industry, '[^a-zA-Z \t\n\v\f\r]', '', 'g')), '[ \t\n\v\f\r]+'), lambda t: t <> ''), lambda t: NOT list_contains(swt.sw, t)), []) AS words FROM applications, (SELECT list(word) AS sw FROM stop_words) swt
