import math

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.functions import randomness
from topicflow.operators import sampling
from topicflow.plans import inputs


def _labelled(spark, tables):
    classes = inputs.classes(spark, tables)
    return classes, inputs.labelled_corpus(spark, tables, classes)


def test_balanced_sample_equals_whole_class_ranking(spark, tables):
    classes, labelled = _labelled(spark, tables)
    counts = {r["label"]: r["n"] for r in sampling.class_counts(labelled, classes).collect()}
    n = min(counts.values())
    got = {r["line_id"] for r in sampling.balanced_sample(labelled, counts, n).collect()}
    # Brute force: rank every row of each class by the same hash order.
    order = Window.partitionBy("label").orderBy(randomness.sample_order("line_id"), "line_id")
    brute = labelled.withColumn("r", F.row_number().over(order)).where(F.col("r") <= n)
    assert got == {r["line_id"] for r in brute.collect()}
    assert len(got) == n * len(counts)


def test_balanced_sample_ignores_partitioning_and_short_bounds(spark, tables):
    classes, labelled = _labelled(spark, tables)
    counts = {r["label"]: r["n"] for r in sampling.class_counts(labelled, classes).collect()}
    n = 50
    a = {r["line_id"] for r in sampling.balanced_sample(labelled.repartition(7), counts, n).collect()}
    # Pretend every class is ten times larger: the bounds keep too few rows
    # and the exact fallback must still give the same sample.
    inflated = {k: v * 10 for k, v in counts.items()}
    b = {r["line_id"] for r in sampling.balanced_sample(labelled.coalesce(1), inflated, n).collect()}
    assert a == b and len(a) == 5 * n


def test_split_is_repeatable_and_near_eighty_percent(spark, tables):
    _, labelled = _labelled(spark, tables)
    one = sampling.train_test_split(labelled).select("line_id", "split")
    two = sampling.train_test_split(labelled.repartition(3)).select("line_id", "split")
    assert sorted(one.collect()) == sorted(two.collect())
    for r in one.join(labelled, "line_id").groupBy("label").agg(
        F.count(F.lit(1)).alias("m"), F.sum((F.col("split") == "train").cast("int")).alias("t")
    ).collect():
        assert abs(r["t"] - 0.8 * r["m"]) <= 2 * math.sqrt(r["m"]) + 1


def test_training_sets_are_balanced_and_disjoint(spark, tables):
    sets = inputs.training_sets(spark, tables)
    per_class = {r["label"]: r["count"] for r in sets.groupBy("label").count().collect()}
    assert len(set(per_class.values())) == 1
    assert sets.select("line_id").distinct().count() == sets.count()


def test_class_counts_include_empty_classes(spark):
    from topicflow.operators.labels import ClassList

    classes = ClassList((0, 1, 2), ("a", "b", "c"))
    labelled = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 2.0)], "line_id BIGINT, label DOUBLE")
    counts = {r["class_name"]: r["n"] for r in sampling.class_counts(labelled, classes).collect()}
    assert counts == {"a": 2, "b": 0, "c": 1}
    size = sampling.balanced_size(sampling.class_counts(labelled, classes), cap=10).first()
    assert (size["n"], size["smallest_class"], size["cap"]) == (0, "b", 10)


def test_labels_skip_hidden_files_and_unlisted_folders(spark):
    from topicflow.operators.labels import ClassList, assign_labels

    lines = spark.createDataFrame(
        [
            (1, "news/train/sport/a.txt", "x"),
            (2, "news/train/sport/.a.txt", "junk"),
            (3, "news/train/sport/_tmp.txt", "junk"),
            (4, "news/train/weather/b.txt", "rain"),
            (5, "news/train/Sport/c.txt", "case differs"),
            (6, "news/train/money/d.txt", ""),
        ],
        "line_id BIGINT, path STRING, sentence STRING",
    )
    out = assign_labels(lines, ClassList((0, 1), ("money", "sport")))
    assert sorted((r["line_id"], r["label"]) for r in out.collect()) == [(1, 1.0), (6, 0.0)]


def test_folder_indexer_agrees_with_index_labels(spark, tables):
    from topicflow.operators.labels import folder_indexer, index_labels, visible_lines
    from topicflow.sources.tables import read_table

    lines = read_table(spark, tables, "article_lines")
    expected = {r["class_name"]: r["label"] for r in index_labels(lines).collect()}
    model = folder_indexer().fit(visible_lines(lines))
    assert {name: float(i) for i, name in enumerate(model.labels)} == expected
