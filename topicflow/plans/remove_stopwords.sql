-- Whitespace tokens without the stop words, compared ignoring case.
WITH parts AS (
    SELECT line_id, sentence, regexp_split_to_array(lower(sentence), '[ \t\n\r\f\x0B]') AS p
    FROM article_lines
),
tokens AS (
    SELECT line_id,
           CASE WHEN sentence = '' THEN ['']
                ELSE list_slice(p, 1, coalesce(len(p) - list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) + 1, 0))
           END AS tokens
    FROM parts
),
stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words)
SELECT line_id, list_filter(tokens, lambda t: NOT list_contains(words, lower(t))) AS tokens
FROM tokens, stop
