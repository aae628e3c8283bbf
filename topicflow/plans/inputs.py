"""Inputs shared by the jobs: tables, the labelled corpus, training sets, models.

Results that several jobs reuse (the balanced sets, the tuned news model and
the model fitted on the whole corpus) are written once per Spark application
under the shared checkpoint folder and read back by later jobs.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.randomness import DEFAULT_SEED
from topicflow.functions.text import collect_stop_words
from topicflow.operators.labels import ClassList, assign_labels, load_class_list
from topicflow.operators.sampling import DEFAULT_CAP, class_counts
from topicflow.sources.corpus import keyed_lines, labelled_texts, read_class_folders
from topicflow.sources.tables import read_table, table_path
from topicflow.workspace import FIT_ROWS, has_version, read_latest, table_state, work_root

TOPIC_CLASSES = "topic_classes"
ARTICLE_LINES = "article_lines"
LABELLED_TWEETS = "labelled_tweets"
TWEET_MESSAGES = "tweet_messages"
STOP_WORDS = "stop_words"

# The word-token hashed-count width of the fixed (untuned) text model.
CORPUS_MODEL_WIDTH = 10_000


def classes(spark: SparkSession, tables: str) -> ClassList:
    return load_class_list(read_table(spark, tables, TOPIC_CLASSES))


def labelled_corpus(
    spark: SparkSession, tables: str, class_list: ClassList | None = None, corpus_folder: str | None = None
) -> DataFrame:
    """Labelled lines of the ``article_lines`` table, or of the class folders of
    text files below ``corpus_folder`` if that is given."""
    class_list = class_list or classes(spark, tables)
    if corpus_folder:
        lines = keyed_lines(read_class_folders(spark, corpus_folder, class_list.names))
    else:
        lines = read_table(spark, tables, ARTICLE_LINES)
    return assign_labels(lines, class_list)


def lines_per_class(
    spark: SparkSession, tables: str, class_list: ClassList, corpus_folder: str | None = None
) -> DataFrame:
    """Lines of each listed class (label, class_name, n) in the corpus that
    :func:`labelled_corpus` reads. Lines of text files are counted as they are
    read: they need no ids for it, so no text is moved."""
    if not corpus_folder:
        return class_counts(labelled_corpus(spark, tables, class_list), class_list)
    lines = read_class_folders(spark, corpus_folder, class_list.names)
    return class_counts(assign_labels(lines.withColumn("line_id", F.lit(None)), class_list), class_list)


def labelled_posts(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_texts(read_table(spark, tables, LABELLED_TWEETS))


def stop_words(spark: SparkSession, tables: str) -> list[str]:
    return collect_stop_words(read_table(spark, tables, STOP_WORDS))


def shared_folder(spark: SparkSession, purpose: str, tables: str, corpus_folder: str | None = None) -> str:
    """A folder for results derived from the corpus, reused within the
    application until the corpus or the class list is replaced."""
    state = table_state(spark, table_path(tables, TOPIC_CLASSES), corpus_folder or table_path(tables, ARTICLE_LINES))
    digest = hashlib.sha1(f"{tables} {state}".encode()).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/{purpose}-{digest}"


def training_sets(
    spark: SparkSession,
    tables: str,
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED,
    corpus_folder: str | None = None,
) -> DataFrame:
    """The balanced train/test sets (line_id, label, class_name, sentence, split)."""
    from topicflow.plans.training import build_training_sets

    folder = shared_folder(spark, f"training-sets-c{cap}-s{seed}", tables, corpus_folder)
    if not (has_version(spark, f"{folder}/train") and has_version(spark, f"{folder}/test")):
        build_training_sets(spark, tables, folder, cap, seed, corpus_folder)
    return read_latest(spark, f"{folder}/train").unionByName(read_latest(spark, f"{folder}/test"))


def news_model(spark: SparkSession, tables: str) -> PipelineModel:
    """The tuned news model (cross-validated width), trained once and saved."""
    from topicflow.plans.models import load_model
    from topicflow.plans.training import train_and_evaluate

    folder = news_model_folder(spark, tables)
    if not has_version(spark, folder):
        train_and_evaluate(spark, tables, folder)
    return load_model(spark, folder)


def news_model_folder(spark: SparkSession, tables: str) -> str:
    return shared_folder(spark, "news-model", tables)


def corpus_model(spark: SparkSession, tables: str) -> PipelineModel:
    """Word tokens, hashed counts (width 10,000) and naive Bayes fitted on every
    labelled corpus line, trained once and saved."""
    from topicflow.plans.models import fit_text_model, load_model, save_model, word_hashed_naive_bayes

    folder = shared_folder(spark, "corpus-model", tables)
    if not has_version(spark, folder):
        class_list = classes(spark, tables)
        pipeline = word_hashed_naive_bayes(CORPUS_MODEL_WIDTH, preaggregate=True)
        model = fit_text_model(labelled_corpus(spark, tables, class_list), class_list, pipeline)
        save_model(spark, model, folder)
    return load_model(spark, folder)


def trained_pipeline(
    spark: SparkSession, tables: str, name: str, stages_factory, rows_per_task: int = FIT_ROWS
) -> PipelineModel:
    """A classifier pipeline fitted on the balanced train set, once per application.

    ``name`` identifies the stages that ``stages_factory()`` builds; jobs that
    score the same pipeline (its own predictions, per-class metrics and the
    classifier comparison) share one fit, saved as a model version.
    """
    from pyspark.ml import Pipeline

    from topicflow.plans.models import fit_text_model, load_model, save_model

    folder = shared_folder(spark, f"pipeline-{name}", tables)
    if not has_version(spark, folder):
        from topicflow.plans.training import split_sets

        train, _ = split_sets(training_sets(spark, tables), rows_per_task)
        model = fit_text_model(train, classes(spark, tables), Pipeline(stages=stages_factory()))
        save_model(spark, model, folder)
    return load_model(spark, folder)
