WITH rows_in AS (SELECT * FROM applications WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)),
words AS (SELECT unnest(list_filter(list_filter(regexp_split_to_array(lower(regexp_replace(industry, '[^a-zA-Z \t\n\v\f\r]', '', 'g')), '[ \t\n\v\f\r]+'), lambda t: t <> ''), lambda t: NOT list_contains(swt.sw, t))) AS word FROM rows_in, (SELECT list(word) AS sw FROM stop_words) swt),
vocab AS (SELECT word, count(*) AS occurrences FROM words GROUP BY word HAVING count(*) >= 5),
ranked AS (SELECT word, row_number() OVER (ORDER BY occurrences DESC, word) AS rank FROM vocab)
SELECT r.application_id AS application_id,
  CASE WHEN length(array_to_string(list_transform(string_split(regexp_replace(coalesce(r.full_name, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')) > 34 THEN 'Unknown' ELSE array_to_string(list_transform(string_split(regexp_replace(coalesce(r.full_name, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END AS full_name,
  CASE WHEN length(array_to_string(list_transform(string_split(regexp_replace(coalesce(r.job_title, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')) > 40 THEN 'Unknown' ELSE array_to_string(list_transform(string_split(regexp_replace(coalesce(r.job_title, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END AS job_title,
  coalesce(r.job_role, 'Unknown') AS job_role,
  array_to_string(list_transform(string_split(regexp_replace(coalesce(r.sub_role, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS sub_role,
  array_to_string(list_transform(string_split(regexp_replace(coalesce(r.company_name, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS company_name,
  CASE WHEN regexp_full_match(coalesce(r.company_size, ''), '[0-9]+([-+][0-9]*)?') THEN r.company_size ELSE 'Unknown' END AS company_size,
  CASE WHEN regexp_full_match(coalesce(r.company_founded, ''), '[0-9]{4}') THEN r.company_founded ELSE 'Unknown' END AS company_founded,
  array_to_string(list_transform(string_split(regexp_replace(coalesce(r.locality, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS locality,
  array_to_string(list_transform(string_split(regexp_replace(coalesce(r.region, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS region,
  coalesce(r.emails, 'Unknown') AS emails,
  array_to_string(list_transform(string_split(regexp_replace(coalesce(r.gender, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS gender,
  array_to_string(list_transform(string_split(regexp_replace(coalesce(r.skills, 'Unknown'), '[^a-zA-Z \t\n\v\f\r]', '', 'g'), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS skills,
  coalesce(r.job_summary, 'Unknown') AS job_summary,
  coalesce(r.summary, 'Unknown') AS summary,
  r.years_experience AS years_experience,
  r.salary AS salary,
  r.loaded_at AS loaded_at,
  coalesce((SELECT arg_min(v.word, v.rank) FROM ranked v
   WHERE r.industry IS NOT NULL AND r.industry <> '' AND contains(lower(r.industry), v.word)), 'Unknown') AS matched_industry,
  CASE WHEN regexp_full_match(coalesce(r.emails, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?') THEN r.emails ELSE 'unknown' END AS email,
  array_to_string(list_transform(list_slice(list_sort(list_transform(list_distinct(list_filter(regexp_split_to_array(translate(lower(coalesce(coalesce(r.job_summary, 'Unknown'), '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t))), lambda u: {'n': -len(list_filter(list_filter(regexp_split_to_array(translate(lower(coalesce(coalesce(r.job_summary, 'Unknown'), '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)), lambda v: v = u)), 'w': u})), 1, 3), lambda s: s.w), ',') AS job_sum_key_word,
  array_to_string(list_transform(list_slice(list_sort(list_transform(list_distinct(list_filter(regexp_split_to_array(translate(lower(coalesce(coalesce(r.summary, 'Unknown'), '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t))), lambda u: {'n': -len(list_filter(list_filter(regexp_split_to_array(translate(lower(coalesce(coalesce(r.summary, 'Unknown'), '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)), lambda v: v = u)), 'w': u})), 1, 3), lambda s: s.w), ',') AS personal_sum_keyword
FROM rows_in r, (SELECT list(word) AS sw FROM stop_words) swt
