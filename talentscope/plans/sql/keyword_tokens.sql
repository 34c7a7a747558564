SELECT application_id, list_filter(regexp_split_to_array(translate(lower(coalesce(job_summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)) AS job_tokens, list_filter(regexp_split_to_array(translate(lower(coalesce(summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)) AS summary_tokens FROM applications, (SELECT list(word) AS sw FROM stop_words) swt
