"""Bursts and drift against trying everything in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from topicflow.functions.text import tokenize_words
from topicflow.operators.bursts import burst_states
from topicflow.plans import evaluation_jobs, inputs, message_monitors
from topicflow.sources.tables import read_table


def _cheapest(n, total, entry_cost):
    """The best of all sequences of states; the fewest burst windows if several cost the same."""
    p = n.sum() / total.sum()
    q = 2 * p / (1 + p)

    def cost(states):
        each = [-(a * math.log(s) if a else 0) - ((t - a) * math.log(1 - s) if t - a else 0) for a, t, s in zip(n, total, (q if b else p for b in states))]
        return sum(each) + entry_cost * sum(b and not before for before, b in zip((False, *states), states))

    return min(product((False, True), repeat=len(n)), key=lambda states: (round(cost(states), 9), sum(states)))


@pytest.mark.parametrize("seed", range(40))
def test_bursts_are_the_cheapest_sequence_of_states(seed):
    rng = np.random.default_rng(seed)
    total = rng.integers(0, 30, 9)
    n = rng.binomial(total, rng.choice([0.2, 0.6], 9))
    if n.sum():
        for cost in (0.0, 1.0, 3.0):
            assert burst_states(n, total, cost).tolist() == list(_cheapest(n, total, cost))


def test_a_steady_share_never_bursts():
    total = np.array([10, 20, 0, 400])
    assert not burst_states(total // 10, total, 0.0).any() and not burst_states(total, total, 0.0).any()


def test_burst_windows_cover_all_messages(spark, small_tables):
    found = message_monitors.topic_bursts(spark, small_tables).collect()
    predictions = Counter(r["prediction"] for r in evaluation_jobs.predict_batch(spark, small_tables).collect())
    counted, starts = Counter(), defaultdict(list)
    for r in found:
        counted[r["prediction"]] += r["n"]
        starts[r["prediction"]].append(r["window_start"])
    assert counted == predictions
    for of_class in starts.values():
        assert sorted(of_class) == sorted(next(iter(starts.values())))
        assert {(b - a).seconds for a, b in zip(sorted(of_class), sorted(of_class)[1:])} == {3600}
    assert message_monitors.bursts(read_table(spark, small_tables, inputs.TWEET_MESSAGES).selectExpr("1D prediction", "kafka_ts").limit(0), "1 hour", 1.0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_a_plain_computation(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    corpus = Counter(w for r in tokenize_words(inputs.labelled_corpus(spark, tables)).select("tokens").collect() for w in r["tokens"])
    times = {(r["kafka_partition"], r["kafka_offset"]): r["kafka_ts"] for r in read_table(spark, tables, inputs.TWEET_MESSAGES).collect()}
    days = defaultdict(Counter)
    decoded = evaluation_jobs.filter_scorable(spark, tables).collect()
    words = tokenize_words(spark.createDataFrame([(i, r["sentence"]) for i, r in enumerate(decoded)], "i INT, sentence STRING"))
    for r in words.collect():
        days[times[decoded[r["i"]]["kafka_partition"], decoded[r["i"]]["kafka_offset"]].date()].update(r["tokens"])
    expected = {}
    for day, counts in days.items():
        parts = {}
        for word in {*corpus, *counts} if counts else ():
            a, b = corpus[word] / corpus.total(), counts[word] / counts.total()
            m = (a + b) / 2
            parts[word] = ((a * math.log2(a / m) if a else 0) + (b * math.log2(b / m) if b else 0)) / 2
        for rank, word in enumerate(sorted(parts, key=lambda w: (-round(parts[w], 12), w.encode()))[:4], 1):
            expected[day, rank] = (parts[word], sum(parts.values()))
    found = {(r["day"], r["rank"]): (r["part"], r["divergence"]) for r in message_monitors.message_drift(spark, tables, k=4).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)
