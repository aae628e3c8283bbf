import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from topicflow.functions.text import word_tokenizer
from topicflow.operators.features import hashing_tf
from topicflow.operators.naive_bayes import LabelGapError, PreAggregatedNaiveBayes, naive_bayes

VOCAB = ["goal", "match", "team", "stock", "market"]


def _fit(spark, estimator):
    train = spark.createDataFrame(
        [(0.0, "goal match goal"), (0.0, "match team"), (1.0, "stock market")], "label DOUBLE, sentence STRING"
    )
    stages = [
        word_tokenizer(),
        CountVectorizerModel.from_vocabulary(VOCAB, inputCol="tokens", outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train)


@pytest.mark.parametrize("make", [naive_bayes, PreAggregatedNaiveBayes])
def test_small_example(spark, make):
    model = _fit(spark, make())
    nb = model.stages[-1]
    assert np.allclose(np.exp(nb.pi.toArray()), [0.6, 0.4])
    posts = spark.createDataFrame([(1, "Goal!"), (2, "stock market"), (3, ""), (4, "unseen")], "id INT, sentence STRING")
    rows = model.transform(posts).orderBy("id").collect()
    assert [r["prediction"] for r in rows] == [0.0, 1.0, 0.0, 0.0]
    p0 = [float(r["probability"][0]) for r in rows]
    assert p0 == pytest.approx([0.759036, 0.155227, 0.6, 0.6], abs=1e-6)


def test_preaggregated_equals_stock_fit(spark, tables):
    from topicflow.plans import inputs

    lines = inputs.labelled_corpus(spark, tables)
    stages = [word_tokenizer(), hashing_tf(10_000)]
    direct = Pipeline(stages=[*stages, naive_bayes()]).fit(lines).stages[-1]
    compact = Pipeline(stages=[*stages, PreAggregatedNaiveBayes()]).fit(lines).stages[-1]
    assert np.allclose(direct.pi.toArray(), compact.pi.toArray(), rtol=0, atol=1e-12)
    assert np.allclose(direct.theta.toArray(), compact.theta.toArray(), rtol=0, atol=1e-9)


def test_parameters_follow_the_formulas(spark, tables):
    """log_prior = ln((n_c+1)/(N+K)), log_theta = ln((T_cj+1)/(T_c+F))."""
    from topicflow.functions.text import tokenize_words
    from topicflow.operators.features import hashed_counts
    from topicflow.plans import corpus_jobs, inputs

    lines = inputs.labelled_corpus(spark, tables)
    n_c = {r["label"]: r["count"] for r in lines.groupBy("label").count().collect()}
    total = sum(n_c.values())
    counts = hashed_counts(tokenize_words(lines), 10_000, "line_id").join(lines.select("line_id", "label"), "line_id")
    t_cj = {(r["label"], r["bucket"]): r["t"] for r in counts.groupBy("label", "bucket").agg(F.sum("count").alias("t")).collect()}
    t_c = {c: sum(v for (cc, _), v in t_cj.items() if cc == c) for c in n_c}
    table = corpus_jobs.naive_bayes(spark, tables)
    sample = table.where(F.col("bucket").isin(0, 1, 17, 4242, 9999)).collect()
    for r in sample:
        c = r["label"]
        assert r["log_prior"] == pytest.approx(math.log((n_c[c] + 1) / (total + len(n_c))), abs=1e-12)
        expected = math.log((t_cj.get((c, r["bucket"]), 0) + 1) / (t_c[c] + 10_000))
        assert r["log_theta"] == pytest.approx(expected, abs=1e-9)
    assert table.count() == 5 * 10_000


def test_label_gaps_are_refused(spark):
    train = spark.createDataFrame([(0.0, "a b"), (2.0, "c d")], "label DOUBLE, sentence STRING")
    with pytest.raises(LabelGapError):
        Pipeline(stages=[word_tokenizer(), hashing_tf(100), PreAggregatedNaiveBayes()]).fit(train)
