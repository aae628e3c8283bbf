-- Naive Bayes (width 10,000) fitted on the balanced train set; per-class test metrics.
WITH labelled AS (
    SELECT l.line_id, CAST(c.class_pos AS DOUBLE) AS label, l.sentence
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
sets AS (
    SELECT line_id, label, sentence,
           CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
                THEN 'train' ELSE 'test' END AS split,
           CAST(CAST(('0x' || substr(md5('fold:42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
    FROM labelled
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY md5('sample:42:' || CAST(line_id AS VARCHAR)), line_id)
            <= (SELECT n FROM size)
),
train AS (SELECT line_id AS rid, label, sentence, fold FROM sets WHERE split = 'train'),
test AS (SELECT line_id AS rid, label, sentence FROM sets WHERE split = 'test'),
chosen AS (SELECT 10000 AS w),
full_tok AS (SELECT rid, label, unnest(regexp_extract_all(lower(sentence), '[a-z0-9_]+')) AS token FROM train),
sc_tok AS (SELECT rid, unnest(regexp_extract_all(lower(sentence), '[a-z0-9_]+')) AS token FROM test),
sc_all AS (SELECT token FROM full_tok UNION SELECT token FROM sc_tok),
sc_hash AS (
    -- MurmurHash3 x86_32 with seed 42 over the token's UTF-8 bytes, read as a signed 32-bit integer.
    SELECT token, hs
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
                                    FROM (SELECT DISTINCT token FROM sc_all)
                                )
                            )
                        )
                    )
                )
            )
        )
    )
),
full_b AS (SELECT f.label, ((h.hs % c.w) + c.w) % c.w AS bucket FROM full_tok f JOIN sc_hash h USING (token) CROSS JOIN chosen c),
f_t AS (SELECT label, bucket, count(*) AS t FROM full_b GROUP BY ALL),
f_tc AS (SELECT label, sum(t) AS t FROM f_t GROUP BY label),
f_n AS (SELECT label, count(*) AS n FROM train GROUP BY label),
f_tot AS (SELECT sum(n) AS n_all, count(*) AS k FROM f_n),
f_classes AS (
    SELECT n.label, ln(n.n + 1.0) - ln(tot.n_all + tot.k) AS log_prior,
           ln(coalesce(tc.t, 0) + (SELECT w FROM chosen)) AS log_denom
    FROM f_n n CROSS JOIN f_tot tot LEFT JOIN f_tc tc ON tc.label = n.label
),
sc_x AS (
    SELECT s.rid, ((h.hs % c.w) + c.w) % c.w AS bucket, count(*) AS x
    FROM sc_tok s JOIN sc_hash h USING (token) CROSS JOIN chosen c GROUP BY ALL
),
sc_xs AS (SELECT rid, sum(x) AS total FROM sc_x GROUP BY rid),
sc_dot AS (
    SELECT x.rid, c.label, sum(x.x * ln(coalesce(t.t, 0) + 1.0)) AS s
    FROM sc_x x CROSS JOIN f_classes c LEFT JOIN f_t t ON t.label = c.label AND t.bucket = x.bucket
    GROUP BY ALL
),
sc_scores AS (
    SELECT r.rid, c.label AS cls, c.log_prior + coalesce(d.s, 0) - coalesce(xs.total, 0) * c.log_denom AS score
    FROM test r CROSS JOIN f_classes c
    LEFT JOIN sc_dot d ON d.rid = r.rid AND d.label = c.label
    LEFT JOIN sc_xs xs ON xs.rid = r.rid
),
tuned AS (
    SELECT rid, cls AS prediction FROM sc_scores
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls) = 1
),
predicted AS (SELECT t.label, p.prediction FROM test t JOIN tuned p USING (rid)),
conf AS (SELECT label, prediction, count(*) AS n FROM predicted GROUP BY ALL),
rates AS (
    SELECT cls AS label, support, n_predicted, n_correct,
           CASE WHEN n_predicted = 0 THEN 0.0 ELSE n_correct / n_predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE n_correct / support END AS recall
    FROM (
        SELECT cls, sum(support) AS support, sum(n_predicted) AS n_predicted, sum(n_correct) AS n_correct
        FROM (
            SELECT label AS cls, n AS support, 0 AS n_predicted, CASE WHEN label = prediction THEN n ELSE 0 END AS n_correct FROM conf
            UNION ALL
            SELECT prediction AS cls, 0, n, 0 FROM conf
        )
        GROUP BY cls
    )
)
SELECT CAST(c.class_pos AS DOUBLE) AS label, c.class_name,
       CAST(coalesce(r.support, 0) AS BIGINT) AS support,
       coalesce(r.precision, 0.0) AS precision,
       coalesce(r.recall, 0.0) AS recall,
       coalesce(CASE WHEN r.precision + r.recall = 0 THEN 0.0 ELSE 2 * r.precision * r.recall / (r.precision + r.recall) END, 0.0) AS f1
FROM topic_classes c LEFT JOIN rates r ON r.label = c.class_pos
