"""Naive Bayes that learns from unlabelled rows too, by expectation-maximisation.

In each round the model so far says how likely each unlabelled row belongs to
each class. The row then counts towards every class by that probability, and a
new model is fitted to all rows. The likelihood of the rows under the model never
falls. A round is one pass over the unlabelled rows that returns sums of the
model's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.vectors import vector_entries
from topicflow.operators.naive_bayes import ClassTotals, fit_totals

#: Stands for the row itself among the features that are summed.
_ROW = -1


def expected_totals(rows: DataFrame, model: NaiveBayesModel) -> tuple[ClassTotals, float]:
    """The totals of ``rows`` (features) where each row counts towards every class by its
    probability, and the log-likelihood of the rows."""
    k, width = model.numClasses, model.numFeatures
    scored = model.transform(rows.select("features")).select(
        F.concat(vector_entries("features"), F.array(F.struct(F.lit(_ROW).alias("index"), F.lit(1.0).alias("value")))).alias("entries"),
        vector_to_array("probability").alias("p"),
        (F.array_max(vector_to_array("rawPrediction")) - F.ln(F.array_max(vector_to_array("probability")))).alias("likelihood"),
    )
    each = scored.select(F.inline("entries"), "p", "likelihood")
    sums = [F.sum(F.col("value") * F.get("p", F.lit(c))).alias(f"c{c}") for c in range(k)]
    likelihood = F.sum(F.when(F.col("index") == _ROW, F.col("likelihood"))).alias("likelihood")
    totals, total_likelihood = ClassTotals(np.zeros(k), np.zeros((k, width))), 0.0
    for row in each.groupBy("index").agg(*sums, likelihood).collect():
        values = [row[f"c{c}"] for c in range(k)]
        if row["index"] == _ROW:
            totals.rows[:], total_likelihood = values, row["likelihood"]
        else:
            totals.counts[:, row["index"]] = values
    return totals, total_likelihood


def adapt(labelled: ClassTotals, rows: DataFrame, rounds: int) -> Iterator[tuple[NaiveBayesModel, float]]:
    """The model after each round and the objective that it reaches, starting with that of the labelled rows alone."""
    spark, totals = rows.sparkSession, labelled
    for _ in range(rounds + 1):
        model = fit_totals(spark, totals)
        prior, weights = model.pi.toArray(), model.theta.toArray()
        expected, likelihood = expected_totals(rows, model)
        known = labelled.rows @ prior + (labelled.counts * weights).sum()
        yield model, float(known + likelihood + prior.sum() + weights.sum())
        totals = labelled + expected
