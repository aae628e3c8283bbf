-- Train when the first 32 bits of md5('42:' || line_id), modulo 100, are below 80.
SELECT l.line_id, CAST(c.class_pos AS DOUBLE) AS label,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(l.line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM article_lines l
JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
