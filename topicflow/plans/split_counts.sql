-- Rows of the balanced sets per split.
WITH labelled AS (
    SELECT l.line_id, c.class_pos AS label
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
SELECT CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ranked WHERE r <= (SELECT n FROM size)
GROUP BY 1
