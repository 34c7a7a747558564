SELECT application_id,
  array_to_string(list_transform(list_slice(list_sort(list_transform(list_distinct(list_filter(regexp_split_to_array(translate(lower(coalesce(job_summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t))), lambda u: {'n': -len(list_filter(list_filter(regexp_split_to_array(translate(lower(coalesce(job_summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)), lambda v: v = u)), 'w': u})), 1, 3), lambda s: s.w), ',') AS job_sum_key_word,
  array_to_string(list_transform(list_slice(list_sort(list_transform(list_distinct(list_filter(regexp_split_to_array(translate(lower(coalesce(summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t))), lambda u: {'n': -len(list_filter(list_filter(regexp_split_to_array(translate(lower(coalesce(summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)), lambda v: v = u)), 'w': u})), 1, 3), lambda s: s.w), ',') AS personal_sum_keyword
FROM applications, (SELECT list(word) AS sw FROM stop_words) swt
