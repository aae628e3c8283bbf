-- Corpus lines of ordinary files in listed class folders, labelled by class position.
SELECT l.line_id, c.class_name, l.sentence, CAST(c.class_pos AS DOUBLE) AS label
FROM article_lines l
JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
