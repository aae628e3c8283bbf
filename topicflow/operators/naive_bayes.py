"""Multinomial naive Bayes that pre-aggregates before it fits.

Naive Bayes only needs, per class, the number of rows and the token count of
every feature. Spark's ``NaiveBayes`` gathers those with one aggregation keyed
on the label, so each class is merged in a single task. On a large corpus,
where one class can hold a third of the rows, that task becomes the
bottleneck. :class:`PreAggregatedNaiveBayes` first sums counts per
``(label, feature)`` (map-side combine, then a shuffle spread over all
features), then fits the stock estimator on one weighted row per class whose
features are the class's mean counts. The fitted model is a stock
``NaiveBayesModel`` with the same priors and weights as a direct fit:

``log_prior[c] = ln((n_c + s) / (N + K*s))``,
``log_theta[c, j] = ln((T_cj + s) / (T_c + F*s))`` with smoothing ``s``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.vectors import vector_entries

# Pseudo-feature that carries one count per row, giving the class sizes in
# the same aggregation as the token counts.
_ROW_MARK = -1


def naive_bayes(features_col: str = "features", label_col: str = "label", smoothing: float = 1.0) -> NaiveBayes:
    """Stock multinomial naive Bayes (for training sets of bounded size)."""
    return NaiveBayes(featuresCol=features_col, labelCol=label_col, smoothing=smoothing, modelType="multinomial")


class LabelGapError(ValueError):
    """Labels are not exactly 0..K-1, which naive Bayes requires."""


def check_dense_labels(labels: list[float]) -> None:
    expected = [float(i) for i in range(len(labels))]
    if sorted(labels) != expected:
        raise LabelGapError(f"labels must be 0..K-1 without gaps, got {sorted(labels)}")


class PreAggregatedNaiveBayes(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Naive Bayes whose fit shuffles per-(label, feature) sums, not rows."""

    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing", TypeConverters.toFloat)

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        smoothing: float = 1.0,
    ):
        super().__init__()
        self._setDefault(smoothing=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NaiveBayesModel:
        features = self.getFeaturesCol()
        # One pass over the data; what comes back is model-sized (classes x width).
        totals = class_totals(dataset, features, self.getLabelCol())
        model = fit_totals(dataset.sparkSession, totals, self.getOrDefault(self.smoothing), self.getPredictionCol())
        return model.setFeaturesCol(features)


@dataclass(frozen=True)
class ClassTotals:
    """What naive Bayes knows of its rows: for each class their number, or the sum
    of their weights, and the summed count of every feature."""

    rows: np.ndarray
    counts: np.ndarray

    def __add__(self, other: ClassTotals) -> ClassTotals:
        return ClassTotals(self.rows + other.rows, self.counts + other.counts)


def class_totals(dataset: DataFrame, features_col: str = "features", label_col: str = "label") -> ClassTotals:
    """The totals of a table's rows, whose labels must be 0..K-1 without gaps."""
    stats = class_statistics(dataset, features_col, label_col).collect()
    check_dense_labels([r["label"] for r in stats])
    rows, counts = np.zeros(len(stats)), np.zeros((len(stats), max((r["size"] for r in stats), default=0)))
    for r in stats:
        rows[int(r["label"])] = r["weight"]
        counts[int(r["label"]), r["indices"]] = r["totals"]
    return ClassTotals(rows, counts)


def fit_totals(spark: SparkSession, totals: ClassTotals, smoothing: float = 1.0, prediction_col: str = "prediction") -> NaiveBayesModel:
    """The stock model of rows with the given totals, fitted on one weighted row per class."""
    from pyspark.ml.linalg import Vectors

    width = totals.counts.shape[1]
    rows = []
    for label, (weight, counts) in enumerate(zip(totals.rows, totals.counts, strict=True)):
        used = np.flatnonzero(counts)
        rows.append((float(label), float(weight), Vectors.sparse(width, used, counts[used] / weight)))
    learner = NaiveBayes(weightCol="weight", smoothing=smoothing, modelType="multinomial", predictionCol=prediction_col)
    return learner.fit(spark.createDataFrame(rows, ["label", "weight", "features"]))


def class_statistics(dataset: DataFrame, features_col: str, label_col: str) -> DataFrame:
    """One row per class: label, weight (rows), size, and the sorted feature
    indices with their summed counts.

    A single pass over ``dataset``: each row contributes its stored entries
    plus one row mark; sums per (label, feature) combine map-side first, and
    each class row holds at most ``size`` entries.
    """
    entries = F.concat(
        vector_entries(features_col),
        F.array(F.struct(F.lit(_ROW_MARK).alias("index"), F.lit(1.0).alias("value"))),
    )
    exploded = dataset.select(
        F.col(label_col).cast("double").alias("label"),
        F.unwrap_udt(F.col(features_col))["size"].alias("size"),
        F.explode(entries).alias("e"),
    )
    sums = exploded.groupBy("label", F.col("e.index").alias("index")).agg(
        F.sum("e.value").alias("total"), F.max("size").alias("size")
    )
    per_class = sums.groupBy("label").agg(
        F.sum(F.when(F.col("index") == _ROW_MARK, F.col("total"))).alias("weight"),
        F.max("size").alias("size"),
        F.array_sort(F.collect_list(F.when(F.col("index") != _ROW_MARK, F.struct("index", "total")))).alias("e"),
    )
    return per_class.select(
        "label", "weight", "size", F.col("e.index").alias("indices"), F.col("e.total").alias("totals")
    )


def parameter_table(spark: SparkSession, model: NaiveBayesModel) -> DataFrame:
    """The model's log priors and log term weights: one row per (class, feature).

    The table has the size of the model (classes x features), never of the data.
    """
    import numpy as np
    import pandas as pd

    pi = model.pi.toArray()
    theta = model.theta.toArray()
    k, f = theta.shape
    frame = pd.DataFrame(
        {
            "label": np.repeat(np.arange(k, dtype="float64"), f),
            "bucket": np.tile(np.arange(f, dtype="int32"), k),
            "log_prior": np.repeat(pi, f),
            "log_theta": theta.reshape(-1),
        }
    )
    return spark.createDataFrame(frame, "label DOUBLE, bucket INT, log_prior DOUBLE, log_theta DOUBLE")
