"""Classification metrics as DataFrames, all derived from one confusion tally.

The tally ``(label, prediction, n)`` is one aggregation with map-side
combining; its size is at most classes squared. Per-class figures come from
that tally with one more small aggregation, so a report scans the scored rows
once. Precision and recall take their standard meanings; a zero denominator
gives 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.operators.labels import ClassList


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio(2.0 * precision * recall, precision + recall)


def confusion_counts(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row per (label, prediction) pair that occurs, with its row count."""
    return scored.groupBy(
        F.col(label_col).cast("double").alias("label"),
        F.col(prediction_col).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("n"))


def per_class_counts(confusion: DataFrame) -> DataFrame:
    """support, n_predicted and n_correct per class value seen as label or prediction."""
    as_label = F.struct(
        F.col("label").alias("cls"),
        F.col("n").alias("support"),
        F.lit(0).cast("bigint").alias("n_predicted"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n_correct"),
    )
    as_prediction = F.struct(
        F.col("prediction").alias("cls"),
        F.lit(0).cast("bigint").alias("support"),
        F.col("n").alias("n_predicted"),
        F.lit(0).cast("bigint").alias("n_correct"),
    )
    parts = confusion.select(F.explode(F.array(as_label, as_prediction)).alias("p")).select("p.*")
    return parts.groupBy(F.col("cls").alias("label")).agg(
        F.sum("support").alias("support"),
        F.sum("n_predicted").alias("n_predicted"),
        F.sum("n_correct").alias("n_correct"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    precision = _ratio(F.col("n_correct"), F.col("n_predicted"))
    recall = _ratio(F.col("n_correct"), F.col("support"))
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    )


def precision_by_class(confusion: DataFrame) -> DataFrame:
    return with_rates(per_class_counts(confusion)).select("label", "n_predicted", "n_correct", "precision")


def recall_by_class(confusion: DataFrame) -> DataFrame:
    return with_rates(per_class_counts(confusion)).select("label", "support", "n_correct", "recall")


def accuracy(confusion: DataFrame) -> DataFrame:
    return confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_correct"),
    ).withColumn("accuracy", _ratio(F.col("n_correct"), F.col("n_rows")))


def weighted_f1(confusion: DataFrame) -> DataFrame:
    """Support-weighted mean of per-class F1 over all rows."""
    rates = with_rates(per_class_counts(confusion))
    return rates.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.sum(F.col("support") * F.col("f1")).alias("_weighted"),
    ).select("n_rows", _ratio(F.col("_weighted"), F.col("n_rows")).alias("weighted_f1"))


def class_report(confusion: DataFrame, classes: ClassList) -> DataFrame:
    """One row per listed class: support, n_predicted, n_correct, precision, recall, f1."""
    listed = classes.as_frame(confusion.sparkSession)
    counts = per_class_counts(confusion)
    joined = listed.join(counts, "label", "left").select(
        "label",
        "class_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("support", "n_predicted", "n_correct")],
    )
    return with_rates(joined)


def class_metrics(confusion: DataFrame, classes: ClassList) -> DataFrame:
    """label, class_name, support, precision, recall, f1 per listed class."""
    return class_report(confusion, classes).select("label", "class_name", "support", "precision", "recall", "f1")


def summary(confusion: DataFrame) -> DataFrame:
    """test_rows, accuracy and weighted_f1 in one row."""
    rates = with_rates(per_class_counts(confusion))
    totals = rates.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.sum("n_correct").alias("_correct"),
        F.sum(F.col("support") * F.col("f1")).alias("_weighted"),
    )
    return totals.select(
        "test_rows",
        _ratio(F.col("_correct"), F.col("test_rows")).alias("accuracy"),
        _ratio(F.col("_weighted"), F.col("test_rows")).alias("weighted_f1"),
    )


def print_report(confusion: DataFrame, title: str) -> None:
    """Print accuracy, and one line per class with its rates (a small collect)."""
    acc = accuracy(confusion).collect()[0]
    rates = with_rates(per_class_counts(confusion)).orderBy("label").collect()
    print(f"{title}: {acc['n_correct']} of {acc['n_rows']} rows right, accuracy {acc['accuracy']}")
    for r in rates:
        print(f"  class {r['label']:g}: precision {r['precision']}, recall {r['recall']}")
