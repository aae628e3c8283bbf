-- Maximal runs of ASCII letters, digits and '_' in the lower-cased line.
SELECT line_id, regexp_extract_all(lower(sentence), '[a-z0-9_]+') AS tokens FROM article_lines
