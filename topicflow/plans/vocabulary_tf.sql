-- Counts per line of the 100 most frequent word tokens of the labelled corpus (ties by term).
WITH labelled AS (
    SELECT l.line_id, regexp_extract_all(lower(l.sentence), '[a-z0-9_]+') AS tokens
    FROM article_lines l
    JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
    WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
),
terms AS (SELECT line_id, unnest(tokens) AS term FROM labelled),
vocab AS (
    SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index
    FROM (SELECT term, count(*) AS n FROM terms GROUP BY term)
    QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 100
)
SELECT t.line_id, t.term, v.term_index, CAST(count(*) AS BIGINT) AS count
FROM terms t JOIN vocab v USING (term)
GROUP BY t.line_id, t.term, v.term_index
