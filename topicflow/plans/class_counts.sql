-- Lines per listed class, zero for a class without lines.
WITH labelled AS (
    SELECT c.class_pos
    FROM article_lines l
    JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
    WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
)
SELECT CAST(c.class_pos AS DOUBLE) AS label, c.class_name, CAST(count(l.class_pos) AS BIGINT) AS n
FROM topic_classes c LEFT JOIN labelled l ON l.class_pos = c.class_pos
GROUP BY c.class_pos, c.class_name
