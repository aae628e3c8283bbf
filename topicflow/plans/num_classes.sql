-- Largest label + 1 against the distinct label count.
WITH labelled AS (
    SELECT c.class_pos AS label
    FROM article_lines l
    JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
    WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
)
SELECT CAST(max(label) + 1 AS INTEGER) AS num_classes,
       CAST(count(DISTINCT label) AS BIGINT) AS distinct_labels,
       (max(label) + 1) <> count(DISTINCT label) AS has_gaps
FROM labelled
