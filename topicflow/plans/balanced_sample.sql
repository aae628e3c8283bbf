-- The first n lines of each class in the order of md5('sample:42:' || line_id), then line_id.
WITH labelled AS (
    SELECT l.line_id, CAST(c.class_pos AS DOUBLE) AS label, c.class_name, l.sentence
    FROM article_lines l
    JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
    WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
),
size AS (
    SELECT least(10000, min(n)) AS n FROM (
        SELECT c.class_pos, count(l.line_id) AS n
        FROM topic_classes c LEFT JOIN labelled l ON l.label = c.class_pos
        GROUP BY c.class_pos
    )
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('sample:42:' || CAST(line_id AS VARCHAR)), line_id) AS r
    FROM labelled
)
SELECT line_id, label, class_name, sentence FROM ranked WHERE r <= (SELECT n FROM size)
