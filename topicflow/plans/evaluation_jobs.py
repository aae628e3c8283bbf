"""Evaluation, model and message-table jobs.

The labelled posts are scored once per job and every metric comes from one
confusion tally of that scoring.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.functions import messages
from topicflow.operators import metrics
from topicflow.plans import inputs
from topicflow.plans.models import best_of, describe_model, load_model
from topicflow.plans.training import test_rows
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize, read_latest, scratch_path, work_root, write_versioned

# ---------------------------------------------------------------- posts, fixed corpus model


def _post_confusion(spark: SparkSession, tables: str) -> DataFrame:
    model = inputs.corpus_model(spark, tables)
    return metrics.confusion_counts(model.transform(inputs.labelled_posts(spark, tables)))


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Label/prediction pairs of the corpus model on the labelled posts."""
    return _post_confusion(spark, tables)


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of labelled posts the corpus model predicts correctly."""
    return metrics.accuracy(_post_confusion(spark, tables))


def precision_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Standard precision per class of the corpus model on the posts."""
    return metrics.precision_by_class(_post_confusion(spark, tables))


def recall_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Standard recall per class of the corpus model on the posts."""
    return metrics.recall_by_class(_post_confusion(spark, tables))


def weighted_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Support-weighted F1 of the corpus model on the posts."""
    return metrics.weighted_f1(_post_confusion(spark, tables))


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Support, predictions, precision, recall and F1 per listed class on the posts."""
    return metrics.class_report(_post_confusion(spark, tables), inputs.classes(spark, tables))


# ---------------------------------------------------------------- tuned news model


def train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Run the flagship; its model becomes the newest version of the shared
    news-model folder that later jobs load."""
    from topicflow.plans.training import train_and_evaluate as flagship

    return flagship(spark, tables, inputs.news_model_folder(spark, tables))


def cross_domain_eval(spark: SparkSession, tables: str) -> DataFrame:
    """Saved news model on the labelled posts: per-class metrics out of domain."""
    return evaluate_saved_model(spark, tables, _saved_news_model(spark, tables))


def evaluate_saved_model(spark: SparkSession, tables: str, model_folder: str) -> DataFrame:
    """Load the newest model in ``model_folder``, score every labelled post,
    print accuracy and per-class precision and recall, return per-class metrics."""
    model = load_model(spark, model_folder)
    confusion = materialize(metrics.confusion_counts(model.transform(inputs.labelled_posts(spark, tables))))
    metrics.print_report(confusion, "Labelled posts")
    return metrics.class_metrics(confusion, inputs.classes(spark, tables))


def _saved_news_model(spark: SparkSession, tables: str) -> str:
    inputs.news_model(spark, tables)
    return inputs.news_model_folder(spark, tables)


def cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Mean weighted F1 per hash width from the tuning of the news model."""
    from topicflow.plans.training import cross_validate as tune

    return tune(spark, tables)


def best_params(spark: SparkSession, tables: str) -> DataFrame:
    """The width that cross-validation chose and its score."""
    return best_of(cross_validate(spark, tables))


def model_save(spark: SparkSession, tables: str) -> DataFrame:
    """Save the tuned model in a folder of this application, replacing the one
    it saved there before, and describe what the folder holds."""
    folder = f"{work_root(spark)}/saved-model"
    inputs.news_model(spark, tables).write().overwrite().save(folder)
    return describe_model(spark, PipelineModel.load(folder))


def model_load(spark: SparkSession, tables: str) -> DataFrame:
    """Score the labelled posts with the model loaded from its folder, no training."""
    model = load_model(spark, _saved_news_model(spark, tables))
    return model.transform(inputs.labelled_posts(spark, tables)).select("label", "sentence", "prediction")


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("filtered", T.ArrayType(T.StringType())),
    ]
)


def predictions_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write test-set label, prediction and word tokens as JSON to a folder of this
    application, replacing what it wrote there before, and read it back."""
    folder = f"{work_root(spark)}/predictions"
    model = inputs.news_model(spark, tables)
    test = test_rows(inputs.training_sets(spark, tables))
    scored = model.transform(test).select(
        "label", "prediction", F.col("tokens").alias("filtered")
    )
    scored.write.mode("overwrite").json(folder)
    return spark.read.schema(EXPORT_SCHEMA).json(folder)


# ---------------------------------------------------------------- message table


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, inputs.TWEET_MESSAGES)


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records with non-null values decoded to id, sentence, original and a corrupt flag."""
    records = _records(spark, tables).where(F.col("value").isNotNull())
    return messages.decode(records).select(
        "kafka_partition", "kafka_offset", "id", "sentence", "original", "corrupt"
    )


def filter_scorable(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded records that carry a sentence, decided per record."""
    return messages.filter_scorable(messages.decode(_records(spark, tables))).select(
        "kafka_partition", "kafka_offset", "id", "sentence", "original"
    )


def message_rejects(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the quarantine table of unscorable records (with reasons) and read it back."""
    folder = folder or scratch_path(spark, "quarantine")
    rejected = messages.rejects(messages.decode(_records(spark, tables))).select(
        "kafka_partition", "kafka_offset", "value", "reason"
    )
    write_versioned(rejected, folder)
    return read_latest(spark, folder)


def predict_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus model's prediction for every scorable record of the table."""
    model = inputs.corpus_model(spark, tables)
    return model.transform(filter_scorable(spark, tables)).select(
        "kafka_partition", "kafka_offset", "id", "prediction"
    )


def reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records set aside from the message topic, per reason: the quarantine's health view.

    One aggregation with map-side combining over the decoded records.
    """
    rejected = messages.rejects(messages.decode(_records(spark, tables)))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
