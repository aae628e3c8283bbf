-- The width with the best mean weighted F1 (the narrowest on ties).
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
tok AS (SELECT rid, label, fold, unnest(regexp_extract_all(lower(sentence), '[a-z0-9_]+')) AS token FROM train),
token_hash AS (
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
                                    FROM (SELECT DISTINCT token FROM tok)
                                )
                            )
                        )
                    )
                )
            )
        )
    )
),
widths AS (SELECT unnest([5000, 10000, 15000, 20000, 25000, 30000]) AS w),
tokb AS (
    SELECT t.rid, t.label, t.fold, w.w, ((th.hs % w.w) + w.w) % w.w AS bucket
    FROM tok t JOIN token_hash th USING (token) CROSS JOIN widths w
),
cnt AS (SELECT w, fold, label, bucket, count(*) AS t FROM tokb GROUP BY ALL),
held AS (SELECT range AS f FROM range(0, 5)),
m_t AS (SELECT c.w, h.f, c.label, c.bucket, sum(c.t) AS t FROM cnt c JOIN held h ON c.fold <> h.f GROUP BY ALL),
m_tc AS (SELECT w, f, label, sum(t) AS t FROM m_t GROUP BY ALL),
m_n AS (SELECT h.f, t.label, count(*) AS n FROM train t JOIN held h ON t.fold <> h.f GROUP BY ALL),
m_tot AS (SELECT f, sum(n) AS n_all, count(*) AS k FROM m_n GROUP BY f),
m_classes AS (
    SELECT w.w, n.f, n.label,
           ln(n.n + 1.0) - ln(tot.n_all + tot.k) AS log_prior,
           ln(coalesce(tc.t, 0) + w.w) AS log_denom
    FROM m_n n JOIN m_tot tot USING (f) CROSS JOIN widths w
    LEFT JOIN m_tc tc ON tc.w = w.w AND tc.f = n.f AND tc.label = n.label
),
cv_x AS (SELECT w, rid, fold AS f, bucket, count(*) AS x FROM tokb GROUP BY ALL),
cv_xs AS (SELECT w, rid, sum(x) AS total FROM cv_x GROUP BY ALL),
cv_dot AS (
    SELECT x.w, x.rid, c.label, sum(x.x * ln(coalesce(t.t, 0) + 1.0)) AS s
    FROM cv_x x JOIN m_classes c ON c.w = x.w AND c.f = x.f
    LEFT JOIN m_t t ON t.w = x.w AND t.f = x.f AND t.label = c.label AND t.bucket = x.bucket
    GROUP BY ALL
),
cv_scores AS (
    SELECT c.w, r.rid, r.fold AS f, r.label AS truth, c.label AS cls,
           c.log_prior + coalesce(d.s, 0) - coalesce(xs.total, 0) * c.log_denom AS score
    FROM train r JOIN m_classes c ON c.f = r.fold
    LEFT JOIN cv_dot d ON d.w = c.w AND d.rid = r.rid AND d.label = c.label
    LEFT JOIN cv_xs xs ON xs.w = c.w AND xs.rid = r.rid
),
cv_best AS (
    SELECT w, f, truth AS label, cls AS prediction FROM cv_scores
    QUALIFY row_number() OVER (PARTITION BY w, rid ORDER BY score DESC, cls) = 1
),
cv_conf AS (SELECT w, f, label, prediction, count(*) AS n FROM cv_best GROUP BY ALL),
cv_rates AS (
    SELECT *,
           CASE WHEN n_predicted = 0 THEN 0.0 ELSE n_correct / n_predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE n_correct / support END AS recall
    FROM (
    SELECT w, f, cls,
           sum(support) AS support, sum(n_predicted) AS n_predicted, sum(n_correct) AS n_correct
    FROM (
        SELECT w, f, label AS cls, n AS support, 0 AS n_predicted, CASE WHEN label = prediction THEN n ELSE 0 END AS n_correct FROM cv_conf
        UNION ALL
        SELECT w, f, prediction AS cls, 0, n, 0 FROM cv_conf
    )
    GROUP BY ALL
)
),
fold_f1 AS (
    SELECT w, f,
           sum(support * CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END)
               / sum(support) AS wf1
    FROM cv_rates GROUP BY w, f
),
cv AS (SELECT w AS num_features, avg(wf1) AS avg_f1 FROM fold_f1 GROUP BY w),
chosen AS (SELECT num_features AS w, avg_f1 FROM cv ORDER BY round(avg_f1, 12) DESC, num_features LIMIT 1)
SELECT CAST(w AS INTEGER) AS num_features, avg_f1 FROM chosen
