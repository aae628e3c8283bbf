"""Stream results equal batch results, and restarts neither lose nor repeat."""

import os
from collections import Counter

import regex
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.plans import inputs
from topicflow.plans.models import fit_text_model, save_model, word_hashed_naive_bayes
from topicflow.sources.tables import read_table
from topicflow.streaming import classify, jobs, running_sums, topic, trends


def _write_parts(spark, records, folder, parts, which):
    """Write chosen offset-range slices as separate subfolders; like a topic
    micro-batch, each slice takes the next offsets of every partition."""
    by_offset = Window.partitionBy("kafka_partition").orderBy("kafka_offset")
    ranked = records.withColumn("_part", F.ntile(parts).over(by_offset))
    for p in which:
        ranked.where(F.col("_part") == p + 1).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{p}"))


def test_restart_neither_loses_nor_repeats(spark, small_tables, scratch):
    model = inputs.corpus_model(spark, small_tables)
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _write_parts(spark, records, src, 4, [0, 1])
    jobs.classify_to_sink(spark, topic.read_record_files(spark, f"{src}/*", 1), model, out)
    _write_parts(spark, records, src, 4, [2, 3])
    jobs.classify_to_sink(spark, topic.read_record_files(spark, f"{src}/*", 1), model, out)

    streamed = classify.parse_results(topic.read_published(spark, f"{out}/topics", classify.RESULT_TOPIC))
    batch = classify.accepted(classify.score_records(records, model)).select("id", "original", "prediction")
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    rejected = classify.parse_rejects(topic.read_published(spark, f"{out}/topics", classify.QUARANTINE_TOPIC))
    assert rejected.count() + streamed.count() == records.count()


def test_windowed_counts_match_batch_with_late_records(spark, small_tables, scratch):
    model = inputs.corpus_model(spark, small_tables)
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src = os.path.join(scratch, "src")
    _write_parts(spark, records, src, 5, range(5))
    late = records.limit(40).withColumn("kafka_ts", F.expr("kafka_ts - INTERVAL 30 DAYS"))
    late.coalesce(1).write.parquet(os.path.join(src, "p9"))  # made-up: comes last, a month late
    records = records.union(late)
    stream = topic.read_record_files(spark, f"{src}/*", 1)
    scored = classify.accepted(classify.score_records(stream, model))
    result = jobs.run_counts(spark, scored, trends.windowed_class_counts, os.path.join(scratch, "trend"))
    batch_scored = classify.accepted(classify.score_records(records, model))
    batch = batch_scored.groupBy(F.window("kafka_ts", "1 hour").alias("w"), "prediction").count().select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "prediction", F.col("count").alias("n")
    )
    assert Counter(map(tuple, result.select("window_start", "window_end", "prediction", "n").collect())) == Counter(
        map(tuple, batch.collect())
    )


def test_line_stream_equals_batch(spark, small_tables, scratch):
    model = inputs.corpus_model(spark, small_tables)
    posts = inputs.labelled_posts(spark, small_tables).select("sentence")
    posts.repartition(3).write.option("lineSep", "\n").text(os.path.join(scratch, "lines"))
    got = jobs.classify_lines(spark, os.path.join(scratch, "lines"), model, os.path.join(scratch, "out"))
    expected = model.transform(posts).select("sentence", "prediction")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_running_totals_survive_a_restart(spark, small_tables, scratch):
    model = inputs.corpus_model(spark, small_tables)
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src = os.path.join(scratch, "src")

    def totals(out):
        stream = topic.read_record_files(spark, f"{src}/*", 1)
        scored = classify.accepted(classify.score_records(stream, model))
        return jobs.run_counts(spark, scored, trends.class_counts, out)

    _write_parts(spark, records, src, 4, [0, 1])
    restarted = os.path.join(scratch, "restarted")
    totals(restarted)
    _write_parts(spark, records, src, 4, [2, 3])
    after_restart = totals(restarted)
    uninterrupted = totals(os.path.join(scratch, "uninterrupted"))
    assert Counter(map(tuple, after_restart.collect())) == Counter(map(tuple, uninterrupted.collect()))
    batch = classify.accepted(classify.score_records(records, model)).groupBy("prediction").count()
    assert Counter(map(tuple, after_restart.collect())) == Counter(map(tuple, batch.collect()))


def test_offsets_only_grow_across_micro_batches(spark, small_tables, scratch):
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src, log = os.path.join(scratch, "src"), os.path.join(scratch, "log")
    _write_parts(spark, records, src, 4, range(4))
    stream = topic.read_record_files(spark, f"{src}/*", 1).select("kafka_partition", "kafka_offset", "value")
    query = (
        stream.writeStream.option("checkpointLocation", os.path.join(scratch, "ck"))
        .foreachBatch(lambda batch, i: batch.withColumn("batch_id", F.lit(i)).write.mode("append").parquet(log))
        .trigger(availableNow=True)
        .start()
    )
    topic.run_to_end(query)
    seen = spark.read.parquet(log)
    assert seen.select("kafka_partition", "kafka_offset", "value").exceptAll(records.select("kafka_partition", "kafka_offset", "value")).count() == 0
    assert seen.count() == records.count()
    spans = seen.groupBy("kafka_partition", "batch_id").agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
    by_partition = {}
    for r in spans.orderBy("kafka_partition", "batch_id").collect():
        by_partition.setdefault(r["kafka_partition"], []).append((r["lo"], r["hi"]))
    assert len({r["batch_id"] for r in spans.collect()}) == 4
    for batches in by_partition.values():
        assert all(prev[1] < nxt[0] for prev, nxt in zip(batches, batches[1:]))


def test_repeated_batches_count_once_and_rejects_not_at_all(spark, small_tables, scratch):
    schema = "prediction DOUBLE, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, msg_key STRING, value STRING"
    rows = spark.createDataFrame([(1.0, 0, i, None, None, None) for i in range(5)], schema)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    rows.coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(schema).parquet(src)
    for checkpoint in ("first", "again"):  # the same batch once more, as after a failure
        topic.run_to_end(running_sums.aggregate_batches(stream, trends.class_counts, os.path.join(scratch, checkpoint), out, jobs.AVAILABLE_NOW))
    assert [tuple(r) for r in running_sums.read_sums(spark, out).collect()] == [(1.0, 5)]
    none = jobs.run_counts(spark, stream.where("prediction > 9"), trends.class_counts, os.path.join(scratch, "none"))
    assert none.collect() == []


def test_merged_counts_equal_those_of_all_batches(spark, small_tables, scratch):
    model = inputs.corpus_model(spark, small_tables)
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")

    def tags():
        scored = classify.accepted(classify.score_records(topic.read_record_files(spark, f"{src}/*", 1), model))
        return jobs.run_counts(spark, scored, trends.tag_counts, out, merge_every=3)

    _write_parts(spark, records, src, 8, range(4))
    tags()
    _write_parts(spark, records, src, 8, range(4, 8))
    found = tags()  # after a stop, and two merges
    expected = Counter()
    for row in classify.accepted(classify.score_records(records, model)).select("kafka_ts", "prediction", "sentence").collect():
        for tag in {t.lower() for t in regex.findall(r"#[\p{L}\p{Nd}_]+", row["sentence"])}:
            expected[row["kafka_ts"].date(), row["prediction"], tag] += 1
    assert {(r["day"], r["prediction"], r["tag"]): r["n"] for r in found.collect()} == expected
    assert sorted(os.listdir(os.path.join(out, "counts", "totals"))) == ["segment=0", "segment=1", "segment=2"]

    top = jobs.trending_tags(spark, small_tables, k=3).collect()
    by_group = {}
    for (day, prediction, tag), n in expected.items():
        by_group.setdefault((day, prediction), []).append((-n, tag.encode()))
    assert sorted(map(tuple, top)) == sorted(
        (*group, i + 1, tag.decode(), -n) for group, tags in by_group.items() for i, (n, tag) in enumerate(sorted(tags)[:3])
    )


def test_distinct_sentences_per_period(spark, small_tables):
    accepted = classify.accepted(
        classify.score_records(read_table(spark, small_tables, inputs.TWEET_MESSAGES), inputs.corpus_model(spark, small_tables))
    )
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("p"), F.date_trunc(p, "kafka_ts").alias("start")) for p in ("hour", "day"))))
    exact = accepted.select(periods, "prediction", "sentence").groupBy("p", "start", "prediction")
    exact = exact.agg(F.count("*").alias("n"), F.count_distinct("sentence").alias("d"))
    expected = {tuple(r)[:3]: (r["n"], r["d"]) for r in exact.collect()}
    found = {tuple(r)[:3]: (r["n"], r["n_distinct"]) for r in jobs.distinct_messages(spark, small_tables).collect()}
    assert found.keys() == expected.keys()
    assert all(n == expected[k][0] and abs(d - expected[k][1]) <= 0.05 * expected[k][1] + 1 for k, (n, d) in found.items())


def test_a_replay_takes_bounded_batches(spark, small_tables, scratch):
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src = os.path.join(scratch, "src")
    _write_parts(spark, records, src, 4, range(4))
    stream = topic.read_record_files(spark, f"{src}/*", batch_bytes=1_000).withColumn("prediction", F.lit(1.0))
    jobs.run_counts(spark, stream, trends.class_counts, scratch)
    batches = spark.read.parquet(os.path.join(scratch, "counts", "batches")).where("batch_id >= 0")
    assert sorted(r["batch_id"] for r in batches.collect()) == [0, 1, 2, 3]


def test_a_new_model_is_taken_up_between_batches_and_after_a_stop(spark, small_tables, scratch):
    class_list = inputs.classes(spark, small_tables)
    corpus = inputs.labelled_corpus(spark, small_tables, class_list)
    served = [fit_text_model(corpus, class_list, word_hashed_naive_bayes(width)) for width in (10_000, 50)]
    records = read_table(spark, small_tables, inputs.TWEET_MESSAGES)
    src, out, models = (os.path.join(scratch, name) for name in ("src", "out", "models"))

    def start():
        stream = topic.read_record_files(spark, f"{src}/*", 1)
        return classify.classify_with_newest(stream, models, f"{out}/_checkpoint", f"{out}/data", {"processingTime": "0 seconds"})

    save_model(spark, served[0], models)
    _write_parts(spark, records, src, 4, [0])
    query = start()
    query.processAllAvailable()
    save_model(spark, served[1], models)
    served[0].write().save(os.path.join(models, "version=99999999-unfinished"))  # never recorded, so never used
    _write_parts(spark, records, src, 4, [1])
    query.processAllAvailable()
    query.stop()
    _write_parts(spark, records, src, 4, [2, 3])
    query = start()
    query.processAllAvailable()
    query.stop()

    found = classify.read_by_version(spark, f"{out}/data").collect()
    expected = [
        {(r["kafka_partition"], r["kafka_offset"]): r["prediction"] for r in classify.accepted(classify.score_records(records, m)).collect()}
        for m in served
    ]
    assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in found) == sorted(expected[0])
    assert all(r["prediction"] == expected[r["model_version"] - 1][r["kafka_partition"], r["kafka_offset"]] for r in found)
    assert {(r["batch"], r["model_version"]) for r in found} == {(0, 1), (1, 2), (2, 2), (3, 2)}
