-- Word-token counts per MurmurHash3 bucket (width 10,000) of every labelled line.
WITH labelled AS (
    SELECT l.line_id, CAST(c.class_pos AS DOUBLE) AS label, l.sentence
    FROM article_lines l
    JOIN topic_classes c ON c.class_name = string_split(l.path, '/')[-2]
    WHERE NOT (starts_with(string_split(l.path, '/')[-1], '.') OR starts_with(string_split(l.path, '/')[-1], '_'))
),
tok AS (SELECT line_id, unnest(regexp_extract_all(lower(sentence), '[a-z0-9_]+')) AS token FROM labelled),
token_bucket AS (
    -- MurmurHash3 x86_32 with seed 42 over the token's UTF-8 bytes, non-negative modulo 10000.
    SELECT token, CAST(((hs % 10000) + 10000) % 10000 AS INTEGER) AS bucket
    FROM (
        SELECT token, CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END AS hs
        FROM (
            SELECT token, xor(h3, h3 >> 16) AS h
            FROM (
                SELECT token, (xor(h2, h2 >> 13) * 3266489909) & 4294967295 AS h3
                FROM (
                    SELECT token, (xor(h1, h1 >> 16) * 2246822507) & 4294967295 AS h2
                    FROM (
                        SELECT token,
                               xor(CASE WHEN n % 4 = 0 THEN hb ELSE xor(hb, (((((((tk * 3432918353) & 4294967295) << 15) | (((tk * 3432918353) & 4294967295) >> 17)) & 4294967295) * 461845907) & 4294967295)) END, CAST(n AS UBIGINT)) AS h1
                        FROM (
                            SELECT token, n,
                                   list_reduce(
                                       list_transform(words, lambda w: (((((((w * 3432918353) & 4294967295) << 15) | (((w * 3432918353) & 4294967295) >> 17)) & 4294967295) * 461845907) & 4294967295)),
                                       lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295,
                                       CAST(42 AS UBIGINT)) AS hb,
                                   list_reduce(
                                       list_transform(range(0, n - 4 * (n // 4)), lambda j: b[4 * (n // 4) + j + 1] << (8 * j)),
                                       lambda a, x: a | x,
                                       CAST(0 AS UBIGINT)) AS tk
                            FROM (
                                SELECT token, b, len(b) AS n,
                                       list_transform(range(0, len(b) // 4),
                                           lambda i: b[4 * i + 1] | (b[4 * i + 2] << 8) | (b[4 * i + 3] << 16) | (b[4 * i + 4] << 24)) AS words
                                FROM (
                                    SELECT token,
                                           list_transform(range(0, octet_length(encode(token))),
                                               lambda i: CAST('0x' || substr(hex(encode(token)), 2 * i + 1, 2) AS UBIGINT)) AS b
                                    FROM (SELECT DISTINCT token FROM tok)
                                )
                            )
                        )
                    )
                )
            )
        )
    )
)
SELECT t.line_id, tb.bucket, CAST(count(*) AS BIGINT) AS count
FROM tok t JOIN token_bucket tb USING (token)
GROUP BY 1, 2
