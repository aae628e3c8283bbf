-- Every folder of ordinary files ranked by line count (descending), then by name.
WITH folders AS (
    SELECT string_split(path, '/')[-2] AS class_name, count(*) AS n
    FROM article_lines
    WHERE NOT (starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '_'))
    GROUP BY 1
)
SELECT class_name, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n DESC, class_name) - 1 AS DOUBLE) AS label
FROM folders
