"""Turn a model's confidence into the share of times that it is right.

Naive Bayes takes words for independent and is therefore far too sure of
itself. Isotonic regression finds, on labelled rows, the rising curve that fits
best how often each confidence is right; the order of rows stays as it was.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Decimals of a confidence: at most 10,001 levels, however many rows there are.
DECIMALS = 4


def with_confidence(scored: DataFrame) -> DataFrame:
    """Scored rows with the probability that the model gives to its prediction."""
    return scored.withColumn("confidence", F.round(F.array_max(vector_to_array("probability")), DECIMALS))


def fit_calibration(labelled: DataFrame) -> IsotonicRegressionModel:
    """The curve for labelled rows with a prediction and a confidence; it adds ``calibrated`` to a table."""
    right = (F.col("label") == F.col("prediction")).cast("double")
    levels = labelled.groupBy("confidence").agg(F.avg(right).alias("right"), F.count("*").cast("double").alias("n"))
    learner = IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="n", predictionCol="calibrated")
    return learner.fit(levels)


def reliability(calibrated: DataFrame, bins: int = 10) -> DataFrame:
    """For each of ``bins`` equal ranges of confidence: rows, the share that is
    right, and what the confidence and the calibrated probability say on average."""
    of = F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).alias("bin")
    right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    rows = calibrated.groupBy(of).agg(F.count("*").alias("n"), right.alias("right"), F.avg("confidence").alias("confidence"), F.avg("calibrated").alias("calibrated"))
    return rows.orderBy("bin")
