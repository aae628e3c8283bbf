"""Jobs that examine, compare and adapt the text models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.functions.randomness import fold_of, sample_order
from topicflow.functions.text import tokenize_words, word_tokenizer
from topicflow.operators import metrics
from topicflow.operators.adaptation import adapt
from topicflow.operators.calibration import fit_calibration, reliability, with_confidence
from topicflow.operators.features import hashing_tf
from topicflow.operators.intervals import score_intervals as intervals
from topicflow.operators.label_check import doubtful_labels
from topicflow.operators.naive_bayes import ClassTotals, class_statistics, class_totals, fit_totals
from topicflow.operators.phrases import phrases, with_phrases
from topicflow.plans import inputs
from topicflow.plans.evaluation_jobs import confusion_counts, filter_scorable
from topicflow.plans.models import class_name_stage, save_model
from topicflow.plans.training import split_sets
from topicflow.workspace import materialize

WIDTH = inputs.CORPUS_MODEL_WIDTH


def _word_counts(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """``rows`` with ``features``, the hashed counts of their word tokens."""
    return hashing_tf(width).transform(tokenize_words(rows)).drop("tokens")


# ---------------------------------------------------------------- how much data


def learning_curve(spark: SparkSession, tables: str, percents: Sequence[int] = (10, 25, 50, 100)) -> DataFrame:
    """Test scores of naive Bayes on growing parts of the train set.

    Each part holds every smaller one, so the lines are read once: the sums of
    a larger part are those of the smaller one and of the lines added to it.
    """
    percents = sorted(set(percents))
    train, test = split_sets(inputs.training_sets(spark, tables))
    order = Window.partitionBy("label").orderBy(sample_order("line_id"), "line_id")
    ranked = train.withColumn("_before", F.row_number().over(order) - 1).withColumn("_of", F.count("*").over(Window.partitionBy("label")))
    # The first part that a line is in: one of t lines is in p percent if fewer than t * p / 100 come before it.
    first = F.size(F.filter(F.lit(percents), lambda p: F.col("_before") * 100 >= F.col("_of") * p))
    n_classes = len(inputs.classes(spark, tables).names)
    parts = _word_counts(ranked.withColumn("part", first).where(F.col("part") < len(percents)))
    totals = _totals_by_part(parts, len(percents), n_classes)

    scored = _word_counts(test).select("label", "features")
    for i, part in enumerate(totals):
        scored = fit_totals(spark, part, prediction_col=f"p{i}").setRawPredictionCol("").setProbabilityCol("").transform(scored)
    predictions = F.inline(F.array(*(F.struct(F.lit(p).alias("train_percent"), F.col(f"p{i}").alias("prediction")) for i, p in enumerate(percents))))
    confusion = materialize(scored.select("label", predictions).groupBy("train_percent", "label", "prediction").agg(F.count("*").alias("n")))
    rows = []
    for percent, part in zip(percents, totals, strict=True):
        of = metrics.summary(confusion.where(F.col("train_percent") == percent).drop("train_percent")).first()
        rows.append((percent, round(part.rows.sum()), of["test_rows"], of["accuracy"], of["weighted_f1"]))
    return spark.createDataFrame(rows, "train_percent INT, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE, weighted_f1 DOUBLE")


def _totals_by_part(rows: DataFrame, n_parts: int, n_classes: int) -> list[ClassTotals]:
    """Class totals of the lines up to each ``part``, from one pass."""
    weights, counts = np.zeros((n_parts, n_classes)), np.zeros((n_parts, n_classes, WIDTH))
    keyed = rows.withColumn("part_label", F.col("part") * n_classes + F.col("label"))
    for r in class_statistics(keyed, "features", "part_label").collect():
        part, label = divmod(int(r["label"]), n_classes)
        weights[part, label] = r["weight"]
        counts[part, label, r["indices"]] = r["totals"]
    return [ClassTotals(w, c) for w, c in zip(weights.cumsum(axis=0), counts.cumsum(axis=0), strict=True)]


# ---------------------------------------------------------------- how sure


def score_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Each score of the corpus model on the labelled posts with its 95% interval."""
    names = list(inputs.classes(spark, tables).names)
    counts = np.zeros((len(names), len(names)), np.int64)
    for row in confusion_counts(spark, tables).collect():
        counts[int(row["label"]), int(row["prediction"])] = row["n"]
    return spark.createDataFrame(list(intervals(counts, names)), "metric STRING, class_name STRING, value DOUBLE, low DOUBLE, high DOUBLE")


def calibrated_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus model's predictions for all messages, with the probability that each is right.

    Prints how well that probability does on posts that a second curve, fitted to the others, hasn't seen.
    """
    model = inputs.corpus_model(spark, tables)
    posts = materialize(with_confidence(model.transform(inputs.labelled_posts(spark, tables))).select("sentence", "label", "prediction", "confidence"))
    fold = fold_of("sentence", 5)
    others, kept_out = posts.where(fold > 0), posts.where(fold == 0)
    if others.take(1) and kept_out.take(1):
        print("Posts kept out of the fit: how often each range of confidence is right")
        reliability(fit_calibration(others).transform(kept_out)).show(truncate=False)
    messages = with_confidence(model.transform(filter_scorable(spark, tables)))
    messages = messages.select("kafka_partition", "kafka_offset", "prediction", "confidence")
    return fit_calibration(posts).transform(messages)


# ---------------------------------------------------------------- which words


def phrase_features(spark: SparkSession, tables: str) -> DataFrame:
    """Word pairs of the corpus that belong together.

    Prints the test scores of naive Bayes with and without such pairs as
    features; there they are chosen from the train set alone.
    """
    sets = tokenize_words(inputs.training_sets(spark, tables)).select("line_id", "label", "split", "tokens")
    is_train = F.col("split") == "train"
    chosen = materialize(phrases(sets.where(is_train)).select("first_word", "second_word"))
    for name, rows in (("words", sets), ("words and pairs", with_phrases(sets, chosen, "line_id"))):
        features = hashing_tf(WIDTH).transform(rows).select("label", "split", "features")
        model = fit_totals(spark, class_totals(features.where(is_train)))
        scores = metrics.summary(metrics.confusion_counts(model.transform(features.where(~is_train)))).first()
        print(f"Features from {name}: accuracy {scores['accuracy']:.4f}, weighted F1 {scores['weighted_f1']:.4f}")
    return phrases(tokenize_words(inputs.labelled_corpus(spark, tables)))


def label_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus lines whose words speak for another class than their folder's."""
    lines = _word_counts(inputs.labelled_corpus(spark, tables)).select("line_id", "label", "sentence", "features")
    return doubtful_labels(lines, class_totals(lines)).select("line_id", "label", "suggested", "gap")


# ---------------------------------------------------------------- other data, other models


def adapt_to_messages(spark: SparkSession, tables: str, rounds: int = 5, model_folder: str | None = None) -> DataFrame:
    """Learn from the unlabelled messages in ``rounds`` rounds; scores on the labelled posts after each.

    The last model is saved in ``model_folder``, or else in a shared folder of the application.
    """
    class_list = inputs.classes(spark, tables)
    messages = materialize(_word_counts(filter_scorable(spark, tables)).select("features"))
    posts = materialize(_word_counts(inputs.labelled_posts(spark, tables)).select("label", "features"))
    rows, model = [], None
    for number, (model, objective) in enumerate(adapt(class_totals(_word_counts(inputs.labelled_corpus(spark, tables))), messages, rounds)):
        scores = metrics.summary(metrics.confusion_counts(model.transform(posts))).first()
        rows.append((number, objective, scores["accuracy"], scores["weighted_f1"]))
    stages = [word_tokenizer("sentence", "tokens"), hashing_tf(WIDTH), model, class_name_stage(class_list)]
    save_model(spark, PipelineModel(stages=stages), model_folder or inputs.shared_folder(spark, "adapted-model", tables))
    return spark.createDataFrame(rows, "round INT, objective DOUBLE, accuracy DOUBLE, weighted_f1 DOUBLE")


def compare_models(rows: DataFrame, current: PipelineModel, candidate: PipelineModel) -> DataFrame:
    """How many ``rows`` (sentence) each pair of predictions has, and their share of the current prediction's rows."""
    both = current.transform(rows.select("sentence")).select("sentence", F.col("prediction").alias("current_prediction"))
    both = candidate.transform(both).groupBy("current_prediction", F.col("prediction").alias("candidate_prediction")).agg(F.count("*").alias("n"))
    of_current = F.sum("n").over(Window.partitionBy("current_prediction"))
    return both.withColumn("share", F.col("n") / of_current)


def model_upgrade_check(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tuned news model would classify messages otherwise than the corpus model in service."""
    return compare_models(filter_scorable(spark, tables), inputs.corpus_model(spark, tables), inputs.news_model(spark, tables))
