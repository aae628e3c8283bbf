"""Laws of the iterative classifiers on the balanced sets of the small tables."""

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.ml import Estimator
from topicflow.plans import inputs, training
from topicflow.workspace import ordered_partitions, work_root


def test_large_training_sets_use_several_tasks(spark):
    rows = spark.range(25_000).withColumnRenamed("id", "line_id")
    assert ordered_partitions(rows, "line_id").rdd.getNumPartitions() == 3


def test_linear_models_are_fitted_in_few_tasks(spark, small_tables, monkeypatch):
    tasks = []

    class CountTasks(Estimator):
        def _fit(self, dataset):
            tasks.append(dataset.rdd.getNumPartitions())
            raise InterruptedError

    rows = spark.range(25_000).selectExpr("id AS line_id", "'train' AS split")
    monkeypatch.setattr(inputs, "has_version", lambda *_: False)
    monkeypatch.setattr(inputs, "training_sets", lambda *_: rows)
    for name in ("svm_one_vs_rest", "logistic_regression", "random_forest"):
        monkeypatch.setitem(training.PIPELINES, name, lambda: [CountTasks()])
        with pytest.raises(InterruptedError):
            training.named_pipeline(spark, small_tables, name)
    assert tasks == [1, 1, 3]


def test_replaced_corpus_gives_new_sets(spark, small_tables, tables, scratch):
    for name, source in (("topic_classes", small_tables), ("article_lines", small_tables)):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = inputs.training_sets(spark, scratch).count()
    spark.read.parquet(f"{tables}/article_lines.parquet").write.mode("overwrite").parquet(f"{scratch}/article_lines.parquet")
    spark.catalog.refreshByPath(f"{scratch}/article_lines.parquet")
    assert inputs.training_sets(spark, scratch).count() > 2 * before


def test_forest_beats_the_largest_class_share(spark, tables):
    rows = training.random_forest(spark, tables).collect()
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    largest = max(sum(r["label"] == c for r in rows) for c in {r["label"] for r in rows}) / len(rows)
    assert accuracy > largest


def test_logistic_probabilities_are_bounded(spark, tables):
    rows = training.logistic_regression(spark, tables).collect()
    assert all(0.2 - 1e-9 <= r["probability"] <= 1.0 + 1e-9 for r in rows)
    assert {r["prediction"] for r in rows} <= {0.0, 1.0, 2.0, 3.0, 4.0}


def test_binary_svm_margin_sign_gives_the_prediction(spark, tables):
    rows = training.svm_binary(spark, tables).collect()
    assert all((r["margin"] > 0) == (r["prediction"] == 1.0) for r in rows)
    assert {r["binary_label"] for r in rows} <= {0.0, 1.0}


def test_metric_reports_sum_to_the_test_rows(spark, tables):
    _, test = training.split_sets(inputs.training_sets(spark, tables))
    n_test = test.count()
    for job in (training.train_untuned, training.logistic_train_and_evaluate):
        rows = job(spark, tables).collect()
        assert sum(r["support"] for r in rows) == n_test
        assert all(0.0 <= r[m] <= 1.0 for r in rows for m in ("precision", "recall", "f1"))


def test_cross_validation_scores_every_width(spark, tables):
    from topicflow.plans import evaluation_jobs

    scores = {r["num_features"]: r["avg_f1"] for r in evaluation_jobs.cross_validate(spark, tables).collect()}
    assert sorted(scores) == [5000, 10000, 15000, 20000, 25000, 30000]
    best = evaluation_jobs.best_params(spark, tables).first()
    assert best["avg_f1"] == max(scores.values())
    assert best["num_features"] == min(w for w, s in scores.items() if s == best["avg_f1"])
    report = evaluation_jobs.train_and_evaluate(spark, tables).collect()
    assert {r["num_features"] for r in report} == {best["num_features"]}
    assert all(not math.isnan(r["f1"]) for r in report)


@pytest.fixture(scope="module")
def own_tables(spark, small_tables):
    """A copy of the small tables whose stop words can be replaced."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("topic_classes", "article_lines", "labelled_tweets", "tweet_messages", "stop_words"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_follow_from_the_predictions(spark, small_tables):
    rows = training.svm_one_vs_rest(spark, small_tables).collect()
    right = Counter(r["label"] for r in rows if r["label"] == r["prediction"])
    support, predicted = Counter(r["label"] for r in rows), Counter(r["prediction"] for r in rows)
    for r in training.svm_train_and_evaluate(spark, small_tables).collect():
        assert r["support"] == support[r["label"]]
        assert r["recall"] == pytest.approx(right[r["label"]] / max(support[r["label"]], 1))
        assert r["precision"] == pytest.approx(right[r["label"]] / max(predicted[r["label"]], 1))
    compared = {r["classifier"]: r for r in training.classifier_comparison(spark, small_tables).collect()}
    assert compared["svm_one_vs_rest"]["accuracy"] == pytest.approx(right.total() / len(rows))
    plain = training.train_untuned(spark, small_tables).collect()
    accuracy = sum(r["recall"] * r["support"] for r in plain) / len(rows)
    features = {r["features"]: r["accuracy"] for r in training.feature_comparison(spark, small_tables).collect()}
    assert compared["naive_bayes"]["accuracy"] == pytest.approx(accuracy) and features["word_hashed"] == pytest.approx(accuracy)
    assert len(compared) == 5 and len(features) == 4 and {r["test_rows"] for r in compared.values()} == {len(rows)}


def test_new_stop_words_refit_the_forest(spark, own_tables):
    def fitted():
        return {name for name in os.listdir(work_root(spark).removeprefix("file:")) if "forest-without" in name}

    report = training.forest_train_and_evaluate(spark, own_tables).collect()
    assert sum(r["support"] for r in report) == training.test_rows(inputs.training_sets(spark, own_tables)).count()
    before = fitted()
    training.forest_train_and_evaluate(spark, own_tables).collect()
    assert fitted() == before
    spark.createDataFrame([("the",)], "word STRING").write.mode("overwrite").parquet(f"{own_tables}/stop_words.parquet")
    spark.catalog.refreshByPath(f"{own_tables}/stop_words.parquet")
    training.forest_train_and_evaluate(spark, own_tables).collect()
    assert len(fitted() - before) == 1
