WITH words AS (SELECT unnest(list_filter(list_filter(regexp_split_to_array(lower(regexp_replace(industry, '[^a-zA-Z \t\n\v\f\r]', '', 'g')), '[ \t\n\v\f\r]+'), lambda t: t <> ''), lambda t: NOT list_contains(swt.sw, t))) AS word FROM applications, (SELECT list(word) AS sw FROM stop_words) swt),
vocab AS (SELECT word, count(*) AS occurrences FROM words GROUP BY word HAVING count(*) >= 5),
ranked AS (SELECT word, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank FROM vocab) SELECT word, occurrences, rank FROM ranked
