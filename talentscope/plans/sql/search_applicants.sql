WITH apps AS (
  SELECT DISTINCT ON (application_id) * FROM applications
  WHERE application_id NOT IN (SELECT DISTINCT application_id FROM applications WHERE COLUMNS(* EXCLUDE (application_id, loaded_at)) IS NULL)
),
swt AS (SELECT list(word) AS sw FROM stop_words),
jobs(job, text) AS (VALUES (1, 'Experienced labourer for concrete, drainage and scaffold work'), (2, 'Maintenance technician for electrical fault finding and repair'), (3, 'Machinery operator for production line, packing and quality')),
asked AS (SELECT DISTINCT job, unnest(list_filter(regexp_split_to_array(translate(lower(coalesce(text, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t))) AS word FROM jobs, swt),
docs AS (SELECT application_id, list_concat(list_filter(regexp_split_to_array(translate(lower(coalesce(job_summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t)), list_filter(regexp_split_to_array(translate(lower(coalesce(summary, '')), '.,:;', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '' AND NOT list_contains(swt.sw, t))) AS words FROM apps, swt),
size AS (SELECT count(*) AS docs, avg(len(words)) AS mean FROM docs),
hits AS (SELECT application_id, word, len(any_value(words)) AS w, count(*) AS f FROM (SELECT application_id, words, unnest(words) AS word FROM docs) WHERE word IN (SELECT word FROM asked) GROUP BY 1, 2),
rare AS (SELECT word, count(*) AS n FROM hits GROUP BY 1),
scores AS (SELECT job, application_id, round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2::DOUBLE * f / (f + 1.2::DOUBLE * (0.25 + 0.75 * w / mean))), 6) AS score
           FROM asked JOIN hits USING (word) JOIN rare USING (word), size GROUP BY 1, 2)
SELECT job, application_id, CAST(row_number() OVER (PARTITION BY job ORDER BY score DESC, application_id) AS INTEGER) AS rank, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
