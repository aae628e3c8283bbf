-- n = min(10000, smallest class); the smallest class by lowest position on ties.
WITH labelled AS (
    SELECT c.class_pos
    FROM article_lines l
    JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
    WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
),
counts AS (
    SELECT c.class_pos, c.class_name, count(l.class_pos) AS n
    FROM topic_classes c LEFT JOIN labelled l ON l.class_pos = c.class_pos
    GROUP BY c.class_pos, c.class_name
)
SELECT CAST(least(10000, min(n)) AS BIGINT) AS n,
       arg_min(class_name, n * 1000000 + class_pos) AS smallest_class,
       CAST(10000 AS INTEGER) AS cap
FROM counts
