-- Cut the lower-cased line at each whitespace character; drop trailing empty tokens; '' gives [''].
WITH parts AS (
    SELECT line_id, sentence, regexp_split_to_array(lower(sentence), '[ \t\n\r\f\x0B]') AS p
    FROM article_lines
)
SELECT line_id,
       CASE WHEN sentence = '' THEN ['']
            ELSE list_slice(p, 1, coalesce(len(p) - list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) + 1, 0))
       END AS tokens
FROM parts
