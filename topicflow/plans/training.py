"""Training jobs: balanced sets, the tuned news model and the other classifiers.

Every job reads the corpus tables from ``tables`` (a folder of Parquet tables)
and returns a DataFrame; models and written tables go to folders given as
arguments or to the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.randomness import DEFAULT_SEED
from topicflow.functions.text import stop_words_remover, whitespace_tokenizer, word_tokenizer
from topicflow.functions.vectors import vector_max
from topicflow.operators import classifiers, metrics
from topicflow.operators.features import TopTermsVectorizer, UsedFeatureSlicer, hashing_tf, idf
from topicflow.operators.labels import ClassList, binarize_labels
from topicflow.operators.naive_bayes import naive_bayes
from topicflow.operators.sampling import DEFAULT_CAP, balanced_sample, train_test_split
from topicflow.plans import inputs
from topicflow.plans.models import (
    DEFAULT_WIDTH,
    cv_table,
    fit_text_model,
    save_model,
    tune_word_hashed_naive_bayes,
    word_hashed_naive_bayes,
)
from topicflow.workspace import FIT_ROWS, materialize, ordered_partitions, read_latest, write_versioned

TFIDF_WIDTH = 15_000
FOREST_WIDTH = 262_144
CV_SCORES = "cv_scores"
# One-vs-rest fits its binary models concurrently, one thread per class.
OVR_PARALLELISM = 5
# A linear fit takes thousands of short steps, and at each of them every task
# passes on a gradient as large as the weights: few, larger tasks are faster.
LINEAR_FIT_ROWS = 100_000
LINEAR_PIPELINES = {"logistic_regression", "svm_one_vs_rest"}
SET_COLUMNS = ["line_id", "label", "class_name", "sentence", "split"]


# ---------------------------------------------------------------- sets


def balanced_sets(
    labelled: DataFrame, sizes: DataFrame, cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED
) -> DataFrame:
    """n = min(cap, smallest class) rows per class, each sent to train (~80%) or test.

    ``sizes`` has the number ``n`` of rows of each ``label``."""
    counts = {r["label"]: r["n"] for r in sizes.collect()}
    n = min([cap, *counts.values()])
    sample = balanced_sample(labelled, counts, n, seed)
    return train_test_split(sample, seed).select(*SET_COLUMNS)


def build_training_sets(
    spark: SparkSession,
    tables: str,
    folder: str,
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED,
    corpus_folder: str | None = None,
) -> DataFrame:
    """Build the balanced sets and write them as ``<folder>/train`` and ``<folder>/test``.

    The lines come from the ``article_lines`` table, or from the class folders
    below ``corpus_folder``. Prints the sizes of both sets and returns them, read back.
    """
    class_list = inputs.classes(spark, tables)
    labelled = inputs.labelled_corpus(spark, tables, class_list, corpus_folder)
    sizes = inputs.lines_per_class(spark, tables, class_list, corpus_folder)
    sets = materialize(balanced_sets(labelled, sizes, cap, seed))
    for side in ("train", "test"):
        write_versioned(sets.where(F.col("split") == side), f"{folder.rstrip('/')}/{side}")
    train = read_latest(spark, f"{folder.rstrip('/')}/train")
    test = read_latest(spark, f"{folder.rstrip('/')}/test")
    print(f"Balanced sets: {train.count()} lines to learn from, {test.count()} held out")
    return train.unionByName(test)


def test_rows(sets: DataFrame) -> DataFrame:
    return sets.where(F.col("split") == "test")


def split_sets(sets: DataFrame, rows_per_task: int = FIT_ROWS) -> tuple[DataFrame, DataFrame]:
    """(train, test); the training side in partitions that depend on its rows alone."""
    return ordered_partitions(sets.where(F.col("split") == "train"), "line_id", rows_per_task), test_rows(sets)


# ---------------------------------------------------------------- naive Bayes


def train_untuned(spark: SparkSession, tables: str, num_features: int = DEFAULT_WIDTH) -> DataFrame:
    """Word tokens, hashed counts and naive Bayes on the balanced train set;
    per-class metrics on the test set."""
    class_list = inputs.classes(spark, tables)
    train, test = split_sets(inputs.training_sets(spark, tables))
    model = fit_text_model(train, class_list, word_hashed_naive_bayes(num_features))
    confusion = metrics.confusion_counts(model.transform(test))
    return metrics.class_metrics(confusion, class_list)


def train_and_evaluate(
    spark: SparkSession, tables: str, model_folder: str, corpus_folder: str | None = None
) -> DataFrame:
    """The flagship: tune the hash width by 5-fold cross-validation, save the
    tuned model in ``model_folder``, report per-class test metrics."""
    class_list = inputs.classes(spark, tables)
    train, test = split_sets(inputs.training_sets(spark, tables, corpus_folder=corpus_folder))
    tuned = tune_word_hashed_naive_bayes(train, class_list)
    print(f"Best hash width: {tuned.num_features} buckets")
    save_model(spark, tuned.model, model_folder)
    write_versioned(cv_table(spark, tuned), f"{model_folder.rstrip('/')}/{CV_SCORES}")
    confusion = materialize(metrics.confusion_counts(tuned.model.transform(test)))
    metrics.print_report(confusion, "News test set")
    return metrics.class_metrics(confusion, class_list).withColumn(
        "num_features", F.lit(tuned.num_features).cast("int")
    )


def train_from_class_folders(spark: SparkSession, tables: str, corpus_folder: str, model_folder: str) -> DataFrame:
    """The flagship on class folders of text files: what was read, kept and recognised of each class."""
    class_list = inputs.classes(spark, tables)
    report = train_and_evaluate(spark, tables, model_folder, corpus_folder)
    lines = inputs.lines_per_class(spark, tables, class_list, corpus_folder)
    lines = materialize(lines.select("label", F.col("n").alias("n_lines")))
    kept = min(DEFAULT_CAP, lines.agg(F.min("n_lines")).first()[0])
    found = report.join(F.broadcast(lines), "label").withColumn("n_kept", F.lit(kept).cast("bigint"))
    return found.select("label", "class_name", "n_lines", "n_kept", "support", "precision", "recall", "f1", "num_features")


def cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Mean weighted F1 over 5 folds of the train set for each hash width.

    The scores are those of the tuning run that produced the saved news model
    (tuned once per application and stored beside the model).
    """
    inputs.news_model(spark, tables)
    return read_latest(spark, f"{inputs.news_model_folder(spark, tables)}/{CV_SCORES}")


# ---------------------------------------------------------------- other classifiers


def word_hashed(stage_width: int = DEFAULT_WIDTH) -> list:
    return [word_tokenizer("sentence", "tokens"), hashing_tf(stage_width, "tokens", "features")]


def whitespace_tfidf(width: int = TFIDF_WIDTH) -> list:
    return [whitespace_tokenizer("sentence", "tokens"), hashing_tf(width, "tokens", "tf"), idf("tf", "features")]


def stopword_free_tfidf(words: list[str], width: int = FOREST_WIDTH) -> list:
    return [
        whitespace_tokenizer("sentence", "raw_tokens"),
        stop_words_remover(words, "raw_tokens", "tokens"),
        hashing_tf(width, "tokens", "tf"),
        idf("tf", "features"),
    ]


def named_pipeline(spark: SparkSession, tables: str, name: str) -> PipelineModel:
    """The pipeline of that name in ``PIPELINES``, fitted once on the train set."""
    rows = LINEAR_FIT_ROWS if name in LINEAR_PIPELINES else FIT_ROWS
    return inputs.trained_pipeline(spark, tables, name, PIPELINES[name], rows)


def _fit_and_score(spark: SparkSession, tables: str, name: str) -> tuple[ClassList, DataFrame]:
    """Score the test set with the named pipeline (fitted once on the train set)."""
    class_list = inputs.classes(spark, tables)
    test = test_rows(inputs.training_sets(spark, tables))
    model = named_pipeline(spark, tables, name)
    return class_list, model.transform(test)


def decision_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Test-set predictions of a depth-5 gini tree on hashed word counts."""
    _, scored = _fit_and_score(spark, tables, "decision_tree")
    return scored.select("line_id", "label", "prediction")


def random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Test-set predictions of a 20-tree forest on hashed word counts."""
    _, scored = _fit_and_score(spark, tables, "random_forest")
    return scored.select("line_id", "label", "prediction")


def logistic_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Test-set predictions and class probability of softmax regression on TF-IDF."""
    _, scored = _fit_and_score(spark, tables, "logistic_regression")
    return scored.select("line_id", "label", "prediction", vector_max("probability").alias("probability"))


def svm_one_vs_rest(spark: SparkSession, tables: str) -> DataFrame:
    """Test-set predictions and largest margin of one-vs-rest linear SVMs on TF-IDF."""
    _, scored = _fit_and_score(spark, tables, "svm_one_vs_rest")
    return scored.select("line_id", "label", "prediction", vector_max("rawPrediction").alias("margin"))


def svm_binary(spark: SparkSession, tables: str, positive: float = 3.0) -> DataFrame:
    """One class against the rest with a linear SVM on TF-IDF features."""
    train, test = split_sets(inputs.training_sets(spark, tables), LINEAR_FIT_ROWS)
    train = binarize_labels(train, positive)
    test = binarize_labels(test, positive)
    svm = classifiers.linear_svm(label_col="binary_label")
    model = Pipeline(stages=[*whitespace_tfidf(), svm]).fit(train)
    scored = model.transform(test)
    margin = F.element_at(vector_to_array(F.col("rawPrediction")), 2)
    return scored.select("line_id", "binary_label", margin.alias("margin"), "prediction")


def _metrics_job(spark: SparkSession, tables: str, name: str) -> DataFrame:
    class_list, scored = _fit_and_score(spark, tables, name)
    return metrics.class_metrics(metrics.confusion_counts(scored), class_list)


def svm_train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF features and one-vs-rest SVMs fitted together on train; test metrics."""
    return _metrics_job(spark, tables, "svm_one_vs_rest")


def logistic_train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class test metrics of softmax regression on TF-IDF features."""
    return _metrics_job(spark, tables, "logistic_regression")


def forest_train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest on stop-word-free TF-IDF (width 262,144); the forest sees
    only the buckets that occur in the training rows, and at each split the
    same share of them as a forest on all buckets would."""
    words = inputs.stop_words(spark, tables)

    def stages() -> list:
        return [
            *stopword_free_tfidf(words),
            UsedFeatureSlicer(inputCol="features", outputCol="used_features"),
            classifiers.random_forest(features_col="used_features", subset=str(FOREST_WIDTH**0.5 / FOREST_WIDTH)),
        ]

    class_list = inputs.classes(spark, tables)
    test = test_rows(inputs.training_sets(spark, tables))
    list_code = hashlib.sha1("\n".join(words).encode()).hexdigest()[:12]
    model = inputs.trained_pipeline(spark, tables, f"forest-without-{list_code}", stages)
    return metrics.class_metrics(metrics.confusion_counts(model.transform(test)), class_list)


# ---------------------------------------------------------------- comparisons


def _summary_row(name_col: str, name: str, scored: DataFrame) -> DataFrame:
    return metrics.summary(metrics.confusion_counts(scored)).select(
        F.lit(name).alias(name_col), "test_rows", "accuracy", "weighted_f1"
    )


def _compare(spark: SparkSession, tables: str, name_col: str, rows_to_pipelines: dict[str, str]) -> DataFrame:
    """Test accuracy and weighted F1 of each named pipeline on one split, one row each."""
    test = test_rows(inputs.training_sets(spark, tables))
    rows = None
    for row_name, pipeline in rows_to_pipelines.items():
        model = named_pipeline(spark, tables, pipeline)
        part = materialize(_summary_row(name_col, row_name, model.transform(test)))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def classifier_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Test accuracy and weighted F1 of each swappable classifier on one split."""
    names = ["naive_bayes", "decision_tree", "random_forest", "logistic_regression", "svm_one_vs_rest"]
    return _compare(spark, tables, "classifier", {n: n for n in names})


def feature_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Test accuracy and weighted F1 of naive Bayes on each feature builder."""
    return _compare(
        spark,
        tables,
        "features",
        {
            "word_hashed": "naive_bayes",
            "whitespace_hashed": "whitespace_hashed",
            "vocabulary_100": "vocabulary_100",
            "tfidf": "tfidf_naive_bayes",
        },
    )


# Named pipelines fitted on the balanced train set; each name is fitted once
# per application and shared by the jobs that score it.
PIPELINES = {
    "naive_bayes": lambda: [*word_hashed(), naive_bayes()],
    "decision_tree": lambda: [*word_hashed(), classifiers.decision_tree()],
    "random_forest": lambda: [*word_hashed(), classifiers.random_forest()],
    "logistic_regression": lambda: [*whitespace_tfidf(), classifiers.logistic_regression()],
    "svm_one_vs_rest": lambda: [*whitespace_tfidf(), classifiers.svm_one_vs_rest(parallelism=OVR_PARALLELISM)],
    "whitespace_hashed": lambda: [
        whitespace_tokenizer("sentence", "tokens"),
        hashing_tf(DEFAULT_WIDTH, "tokens", "features"),
        naive_bayes(),
    ],
    "vocabulary_100": lambda: [
        word_tokenizer("sentence", "tokens"),
        TopTermsVectorizer(inputCol="tokens", outputCol="features", vocabSize=100),
        naive_bayes(),
    ],
    "tfidf_naive_bayes": lambda: [*whitespace_tfidf(), naive_bayes()],
}
