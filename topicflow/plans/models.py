"""Text model pipelines, tuning, and saving/loading models as versions.

A text model is a stock ``PipelineModel``: tokenizer, feature stages,
classifier and an ``IndexToString`` stage that carries the class names. It
therefore holds everything needed to score raw text and loads without any
code from this package.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions import randomness
from topicflow.functions.text import word_tokenizer
from topicflow.operators.features import hashing_tf
from topicflow.operators.labels import ClassList
from topicflow.operators.naive_bayes import PreAggregatedNaiveBayes, check_dense_labels, naive_bayes
from topicflow.workspace import latest_version_path, new_version, record_version

WIDTH_GRID = (5_000, 10_000, 15_000, 20_000, 25_000, 30_000)
DEFAULT_WIDTH = 10_000
NUM_FOLDS = 5


def class_name_stage(classes: ClassList, input_col: str = "prediction", output_col: str = "predicted_class") -> IndexToString:
    check_dense_labels(classes.labels)
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(classes.names))


def word_hashed_naive_bayes(num_features: int = DEFAULT_WIDTH, preaggregate: bool = False) -> Pipeline:
    """Word tokens -> hashed counts -> multinomial naive Bayes (smoothing 1).

    ``preaggregate`` fits through per-(label, bucket) sums; use it when the
    training rows are not bounded (a whole corpus rather than a capped sample).
    """
    classifier = PreAggregatedNaiveBayes() if preaggregate else naive_bayes()
    return Pipeline(stages=[word_tokenizer("sentence", "tokens"), hashing_tf(num_features, "tokens", "features"), classifier])


def with_class_names(model: PipelineModel, classes: ClassList) -> PipelineModel:
    return PipelineModel(stages=[*model.stages, class_name_stage(classes)])


@dataclass
class TunedModel:
    model: PipelineModel
    num_features: int
    widths: list[int]
    avg_f1: list[float]


def tune_word_hashed_naive_bayes(
    train: DataFrame,
    classes: ClassList,
    widths: Sequence[int] = WIDTH_GRID,
    num_folds: int = NUM_FOLDS,
    seed: int = randomness.DEFAULT_SEED,
    parallelism: int = 6,
    key: str = "line_id",
) -> TunedModel:
    """Choose the hash width by k-fold cross-validation on weighted F1.

    Folds come from a hash of the row key (repeatable, not stratified). The
    text is tokenized once, outside the grid; each of the widths x folds
    fits hashes and counts its own features, and the best width (the first
    on ties) is refitted on all training rows.
    """
    tokens = word_tokenizer("sentence", "tokens").transform(
        train.withColumn("fold", randomness.fold_of(key, num_folds, seed))
    ).select("label", "tokens", "fold")
    tokens = tokens.persist()
    htf = hashing_tf(widths[0], "tokens", "features")
    estimator = Pipeline(stages=[htf, naive_bayes()])
    grid = ParamGridBuilder().addGrid(htf.numFeatures, list(widths)).build()
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
        numFolds=num_folds,
        foldCol="fold",
        parallelism=parallelism,
    )
    try:
        cv_model: CrossValidatorModel = cv.fit(tokens)
    finally:
        tokens.unpersist()
    best: PipelineModel = cv_model.bestModel
    full = PipelineModel(stages=[word_tokenizer("sentence", "tokens"), *best.stages, class_name_stage(classes)])
    widths_used = [pm[htf.numFeatures] for pm in grid]
    return TunedModel(full, model_num_features(full), widths_used, list(cv_model.avgMetrics))


def fit_text_model(train: DataFrame, classes: ClassList, pipeline: Pipeline) -> PipelineModel:
    """Fit ``pipeline`` and append the class-name stage."""
    return with_class_names(pipeline.fit(train), classes)


def find_stage(model: PipelineModel, kind: type) -> Transformer:
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise LookupError(f"no {kind.__name__} stage in the model")


def model_num_features(model: PipelineModel) -> int:
    return int(find_stage(model, HashingTF).getNumFeatures())


def describe_model(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """num_features, num_classes and class_names of a saved text model."""
    names = list(find_stage(model, IndexToString).getLabels())
    nb: NaiveBayesModel = find_stage(model, NaiveBayesModel)
    return spark.createDataFrame(
        [(model_num_features(model), int(nb.numClasses), names)],
        "num_features INT, num_classes INT, class_names ARRAY<STRING>",
    )


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save ``model`` as the newest version in ``folder`` and return its path.

    Loading the folder afterwards gives this model; earlier versions stay on
    disk untouched, so a failed save never destroys the model in service.
    """
    version = new_version()
    path = f"{folder.rstrip('/')}/version={version}"
    model.write().save(path)
    record_version(spark, folder, version, path)
    return path


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the newest model version saved in ``folder``."""
    return PipelineModel.load(latest_version_path(spark, folder))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``df`` (a batch or a stream); adds ``prediction``."""
    return model.transform(df)


def cv_table(spark: SparkSession, tuned: TunedModel) -> DataFrame:
    rows = [(int(w), float(m)) for w, m in zip(tuned.widths, tuned.avg_f1)]
    return spark.createDataFrame(rows, "num_features INT, avg_f1 DOUBLE")


def best_of(cv_scores: DataFrame) -> DataFrame:
    """The width with the highest score, the first in grid order on ties.

    Grid order is ascending width, so ties go to the narrowest width.
    """
    return cv_scores.agg(
        F.max_by(F.struct("num_features", "avg_f1"), F.struct(F.col("avg_f1"), -F.col("num_features"))).alias("b")
    ).select("b.num_features", "b.avg_f1")
