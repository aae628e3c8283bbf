"""Reports on the corpus and the message stream, against plain Python counts."""

from collections import Counter, defaultdict
from fractions import Fraction

from topicflow.functions.text import tokenize_words
from topicflow.plans import corpus_jobs, evaluation_jobs, inputs
from topicflow.streaming import jobs


def test_keywords_match_exact_fractions(spark, small_tables):
    counts = defaultdict(Counter)
    for row in tokenize_words(inputs.labelled_corpus(spark, small_tables)).select("label", "tokens").collect():
        counts[row["label"]].update(row["tokens"])
    total = sum(counts.values(), Counter())
    expected = set()
    for label, words in counts.items():
        order = sorted(words, key=lambda w: (-Fraction(words[w] + 1, total[w] - words[w] + 1), -words[w], w))
        expected |= {(label, i + 1, w, words[w], total[w] - words[w]) for i, w in enumerate(order[:20])}
    found = corpus_jobs.class_keywords(spark, small_tables).drop("class_name").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_windowed_rejects_sum_to_all_rejects(spark, small_tables):
    per_reason = Counter()
    for row in jobs.stream_rejects_by_reason(spark, small_tables).collect():
        assert (row["window_end"] - row["window_start"]).total_seconds() == 3600
        per_reason[row["reason"]] += row["n"]
    assert per_reason and per_reason == dict(map(tuple, evaluation_jobs.reject_counts(spark, small_tables).collect()))
