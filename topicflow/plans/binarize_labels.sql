-- Class 3 against the rest.
SELECT l.line_id, CAST(c.class_pos AS DOUBLE) AS label,
       CASE WHEN c.class_pos = 3 THEN 1.0 ELSE 0.0 END AS binary_label
FROM article_lines l
JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
