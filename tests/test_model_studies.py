"""Studies of the text models against plain Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from topicflow.functions.text import tokenize_words
from topicflow.operators import metrics
from topicflow.operators.adaptation import adapt
from topicflow.operators.features import hashing_tf
from topicflow.operators.intervals import score_intervals
from topicflow.operators.naive_bayes import class_totals
from topicflow.operators.phrases import phrases, with_phrases
from topicflow.plans import evaluation_jobs, inputs, model_studies, training
from topicflow.plans.models import load_model


def test_learning_curve_ends_at_the_whole_train_set(spark, small_tables):
    curve = {r["train_percent"]: r for r in model_studies.learning_curve(spark, small_tables, [100, 10, 50]).collect()}
    sets = inputs.training_sets(spark, small_tables)
    sizes = [r["count"] for r in sets.where("split = 'train'").groupBy("label").count().collect()]
    assert {p: r["train_rows"] for p, r in curve.items()} == {p: sum(-(-t * p // 100) for t in sizes) for p in (10, 50, 100)}
    report = training.train_untuned(spark, small_tables).collect()
    n = sum(r["support"] for r in report)
    assert all(r["test_rows"] == n for r in curve.values())
    assert curve[100]["accuracy"] == pytest.approx(sum(r["support"] * r["recall"] for r in report) / n)
    assert curve[100]["weighted_f1"] == pytest.approx(sum(r["support"] * r["f1"] for r in report) / n)


def test_intervals_equal_those_of_drawing_rows():
    counts = np.array([[40, 5, 0], [3, 20, 2], [0, 0, 10]])
    rows = [(a, b) for a in range(3) for b in range(3) for _ in range(counts[a, b])]
    rng = np.random.default_rng(3)
    drawn = [np.mean([rows[i][0] == rows[i][1] for i in rng.integers(0, len(rows), len(rows))]) for _ in range(4_000)]
    found = {(m, c): (v, low, high) for m, c, v, low, high in score_intervals(counts, ["a", "b", "c"])}
    value, low, high = found["accuracy", "all"]
    assert value == 70 / 80
    assert np.quantile(drawn, 0.005) <= low <= np.quantile(drawn, 0.05) and np.quantile(drawn, 0.95) <= high <= np.quantile(drawn, 0.995)
    assert found == {(m, c): (v, low, high) for m, c, v, low, high in score_intervals(counts, ["a", "b", "c"])}
    assert all(0 <= low <= high <= 1 for _, low, high in found.values())
    assert next(iter(score_intervals(np.diag([3, 4]), ["a", "b"])))[2:] == (1, 1, 1)
    assert {row[2:] for row in score_intervals(np.zeros((2, 2), int), ["a", "b"])} == {(0, 0, 0)}


def test_interval_values_are_the_reported_scores(spark, small_tables):
    found = {(r["metric"], r["class_name"]): r["value"] for r in model_studies.score_intervals(spark, small_tables).collect()}
    assert found["accuracy", "all"] == pytest.approx(evaluation_jobs.accuracy(spark, small_tables).first()["accuracy"])
    assert found["weighted_f1", "all"] == pytest.approx(evaluation_jobs.weighted_f1(spark, small_tables).first()["weighted_f1"])
    for row in evaluation_jobs.class_report(spark, small_tables).collect():
        assert all(found[m, row["class_name"]] == pytest.approx(row[m]) for m in ("precision", "recall", "f1"))


def test_calibration_is_the_best_rising_curve(spark, tables):
    model = inputs.corpus_model(spark, tables)
    levels = defaultdict(list)
    for r in model.transform(inputs.labelled_posts(spark, tables)).select("label", "prediction", "probability").collect():
        levels[round(max(r["probability"]), 4)].append(float(r["label"] == r["prediction"]))
    blocks = []  # pool neighbours that fall, one level at a time
    for level in sorted(levels):
        blocks.append([sum(levels[level]), len(levels[level]), [level]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            right, n, of = blocks.pop()
            blocks[-1] = [blocks[-1][0] + right, blocks[-1][1] + n, blocks[-1][2] + of]
    expected = {level: right / n for right, n, of in blocks for level in of}
    found = model_studies.calibrated_messages(spark, tables)
    predicted = {tuple(r) for r in evaluation_jobs.predict_batch(spark, tables).drop("id").collect()}
    rows = found.collect()
    assert {(r["kafka_partition"], r["kafka_offset"], r["prediction"]) for r in rows} == predicted
    assert all(r["calibrated"] == pytest.approx(expected[r["confidence"]], abs=1e-9) for r in rows if r["confidence"] in expected)
    by_confidence = sorted((r["confidence"], r["calibrated"]) for r in rows)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(by_confidence, by_confidence[1:]))


def test_phrases_equal_a_plain_count(spark, small_tables):
    lines = [r["tokens"] for r in tokenize_words(inputs.labelled_corpus(spark, small_tables)).select("tokens").collect()]
    pairs = Counter(pair for tokens in lines for pair in zip(tokens, tokens[1:]))
    first, second, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    expected = {}
    for (a, b), n in pairs.items():
        row, column = first[a], second[b]
        cells = [(n, row * column), (row - n, row * (total - column)), (column - n, (total - row) * column)]
        cells.append((total - row - column + n, (total - row) * (total - column)))
        g2 = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if n * total > row * column and n >= 2 and g2 >= 10.83:
            expected[a, b] = (n, row * column / total, g2)
    rows = spark.createDataFrame([(tokens,) for tokens in lines], "tokens ARRAY<STRING>")
    found = {(r["first_word"], r["second_word"]): (r["n"], r["expected"], r["g2"]) for r in phrases(rows, min_count=2).collect()}
    assert found.keys() == expected.keys() and all(found[p] == pytest.approx(expected[p]) for p in expected)


def test_chosen_pairs_become_tokens(spark):
    rows = spark.createDataFrame([(1, ["a", "b", "a", "b"]), (2, ["b", "a"]), (3, [])], "i INT, tokens ARRAY<STRING>")
    chosen = spark.createDataFrame([("a", "b")], "first_word STRING, second_word STRING")
    found = {r["i"]: r["tokens"] for r in with_phrases(rows, chosen, "i").collect()}
    assert found == {1: ["a", "b", "a", "b", "a b", "a b"], 2: ["b", "a"], 3: []}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_audit_equals_models_without_each_text(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    width = inputs.CORPUS_MODEL_WIDTH
    rows = hashing_tf(width).transform(tokenize_words(inputs.labelled_corpus(spark, tables))).collect()
    n, counts, copies = np.zeros(5), np.zeros((5, width)), defaultdict(Counter)
    for r in rows:
        n[int(r["label"])] += 1
        counts[int(r["label"]), r["features"].indices] += r["features"].values
        copies[r["sentence"]][int(r["label"])] += 1
    expected = {}
    for r in rows:
        if not len(r["features"].indices):
            continue
        n_left, counts_left = n.copy(), counts[:, r["features"].indices].copy()
        sums = counts.sum(axis=1)
        for label, m in copies[r["sentence"]].items():
            n_left[label] -= m
            counts_left[label] -= m * r["features"].values
            sums[label] -= m * r["features"].values.sum()
        scores = np.log((n_left + 1) / (n_left.sum() + 5)) + np.log((counts_left + 1) / (sums + width)[:, None]) @ r["features"].values
        gap = scores.max() - scores[int(r["label"])]
        if gap > 1e-3:
            expected[r["line_id"]] = (r["label"], float(scores.argmax()), pytest.approx(gap, abs=1e-6))
    found = {r["line_id"]: (r["label"], r["suggested"], r["gap"]) for r in model_studies.label_audit(spark, tables).where("gap > 0.001").collect()}
    assert found == expected


def test_adaptation_never_loses_likelihood(spark, small_tables, scratch):
    rounds = model_studies.adapt_to_messages(spark, small_tables, rounds=3, model_folder=scratch).collect()
    assert all(b["objective"] >= a["objective"] - 1e-6 * abs(a["objective"]) for a, b in zip(rounds, rounds[1:]))
    assert rounds[0]["accuracy"] == pytest.approx(evaluation_jobs.accuracy(spark, small_tables).first()["accuracy"])
    saved = load_model(spark, scratch).transform(inputs.labelled_posts(spark, small_tables))
    assert metrics.accuracy(metrics.confusion_counts(saved)).first()["accuracy"] == pytest.approx(rounds[-1]["accuracy"])


def test_adaptation_without_messages_keeps_the_model(spark, small_tables):
    lines = hashing_tf(100).transform(tokenize_words(inputs.labelled_corpus(spark, small_tables)))
    found = list(adapt(class_totals(lines), lines.select("features").limit(0), rounds=2))
    assert len({objective for _, objective in found}) == 1
    assert np.allclose(found[0][0].theta.toArray(), found[-1][0].theta.toArray())


def test_a_model_agrees_with_itself(spark, small_tables):
    messages, model = evaluation_jobs.filter_scorable(spark, small_tables), inputs.corpus_model(spark, small_tables)
    same = model_studies.compare_models(messages, model, model).collect()
    assert all(r["current_prediction"] == r["candidate_prediction"] and r["share"] == 1 for r in same)
    differ = model_studies.model_upgrade_check(spark, small_tables).collect()
    assert sum(r["n"] for r in differ) == sum(r["n"] for r in same) == messages.count()
