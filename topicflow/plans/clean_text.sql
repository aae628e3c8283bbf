-- Word tokens of ordinary files' lines, stop words removed, joined by single spaces.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words)
SELECT line_id,
       array_to_string(list_filter(regexp_extract_all(lower(sentence), '[a-z0-9_]+'),
                                   lambda t: NOT list_contains(words, t)), ' ') AS clean
FROM article_lines, stop
WHERE NOT (starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '_'))
