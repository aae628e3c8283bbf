"""Corpus and feature jobs: labels, class sizes, samples, tokens and features.

Each job reads the tables from ``tables`` and returns a DataFrame. Tokenizing
and hashing are map-only; class sizes and document frequencies aggregate with
map-side combining; nothing row-sized reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicflow.functions.text import (
    clean_text as clean_text_column,
    remove_stopwords as remove_stopwords_column,
    tokenize_whitespace as whitespace_tokens,
    tokenize_words as word_tokens,
)
from topicflow.operators import labels, sampling
from topicflow.operators.features import (
    hashed_counts,
    hashing_tf,
    idf,
    idf_table,
    tfidf_entries,
    top_terms,
    vocabulary_counts,
)
from topicflow.operators.naive_bayes import parameter_table
from topicflow.plans import inputs
from topicflow.plans.training import FOREST_WIDTH, TFIDF_WIDTH
from topicflow.sources.tables import read_table

WIDTH = 10_000


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, inputs.ARTICLE_LINES)


def assign_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus lines of listed class folders with label = class position; other folders and hidden files are left out."""
    return inputs.labelled_corpus(spark, tables)


def index_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels from folder names by line count, most lines first (ties by name), over every folder."""
    return labels.index_labels(_lines(spark, tables)).select("class_name", "n", "label")


def binarize_labels(spark: SparkSession, tables: str, positive: float = 3.0) -> DataFrame:
    """One class (default 3) against the rest, as a one-vs-rest learner sees the labels."""
    out = labels.binarize_labels(inputs.labelled_corpus(spark, tables), positive)
    return out.select("line_id", "label", "binary_label")


def num_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Largest label + 1 against the distinct label count, flagging gaps."""
    return labels.num_classes(inputs.labelled_corpus(spark, tables))


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per listed class, 0 for a class without lines."""
    class_list = inputs.classes(spark, tables)
    return sampling.class_counts(inputs.labelled_corpus(spark, tables, class_list), class_list)


def balanced_size(spark: SparkSession, tables: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """How many lines each class contributes: min(cap, smallest class)."""
    return sampling.balanced_size(class_counts(spark, tables), cap)


def balanced_sample(spark: SparkSession, tables: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """Exactly n lines of every class, the first n in a repeatable hash order."""
    class_list = inputs.classes(spark, tables)
    labelled = inputs.labelled_corpus(spark, tables, class_list)
    counts = {r["label"]: r["n"] for r in sampling.class_counts(labelled, class_list).collect()}
    n = min([cap, *counts.values()])
    return sampling.balanced_sample(labelled, counts, n).select("line_id", "label", "class_name", "sentence")


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each labelled line sent to train (about 80%) or test by a hash of its id."""
    return sampling.train_test_split(inputs.labelled_corpus(spark, tables)).select("line_id", "label", "split")


def build_training_sets(spark: SparkSession, tables: str) -> DataFrame:
    """The balanced sets, written once under the shared folder and read back."""
    return inputs.training_sets(spark, tables).select(
        "line_id", "label", "class_name", "sentence", "split"
    )


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the balanced train and test sets."""
    return sampling.split_counts(inputs.training_sets(spark, tables))


# ---------------------------------------------------------------- tokens


def tokenize_words(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-case runs of ASCII letters, digits and underscore of every line."""
    return word_tokens(_lines(spark, tables)).select("line_id", "tokens")


def tokenize_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """The lower-cased line cut at every whitespace character, punctuation kept."""
    return whitespace_tokens(_lines(spark, tables)).select("line_id", "tokens")


def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace tokens without the stop-word list, compared ignoring case."""
    words = inputs.stop_words(spark, tables)
    tokens = whitespace_tokens(_lines(spark, tables), "sentence", "raw_tokens")
    return remove_stopwords_column(tokens, words, "raw_tokens", "tokens").select("line_id", "tokens")


def clean_text(spark: SparkSession, tables: str) -> DataFrame:
    """Word tokens without stop words, joined by single spaces: the cleaned corpus text."""
    words = inputs.stop_words(spark, tables)
    lines = labels.visible_lines(_lines(spark, tables))
    return clean_text_column(lines, words).select("line_id", "clean")


# ---------------------------------------------------------------- features


def hashed_tf(spark: SparkSession, tables: str, num_features: int = WIDTH) -> DataFrame:
    """Word-token counts per hash bucket of every labelled line (long form)."""
    tokens = word_tokens(inputs.labelled_corpus(spark, tables))
    return hashed_counts(tokens, num_features, "line_id")


def vocabulary_tf(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """Counts per line of the 100 most frequent word tokens (long form)."""
    tokens = word_tokens(inputs.labelled_corpus(spark, tables)).select("line_id", "tokens")
    vocab = top_terms(tokens, k)
    return vocabulary_counts(tokens, vocab, "line_id")


def idf_weights(spark: SparkSession, tables: str, num_features: int = WIDTH) -> DataFrame:
    """Document frequency and inverse document frequency per hash bucket."""
    stages = [hashing_tf(num_features, "tokens", "tf"), idf("tf", "features")]
    tokens = word_tokens(inputs.labelled_corpus(spark, tables))
    model = Pipeline(stages=stages).fit(tokens)
    return idf_table(spark, model.stages[-1])


def tfidf(spark: SparkSession, tables: str, num_features: int = TFIDF_WIDTH) -> DataFrame:
    """TF-IDF of whitespace tokens fitted on the corpus, applied to the posts."""
    from topicflow.plans.training import whitespace_tfidf

    model = Pipeline(stages=whitespace_tfidf(num_features)).fit(inputs.labelled_corpus(spark, tables))
    vectors = model.transform(inputs.labelled_posts(spark, tables))
    return tfidf_entries(vectors, "features", ["label", "sentence"])


def tfidf_no_stopwords(spark: SparkSession, tables: str, num_features: int = FOREST_WIDTH) -> DataFrame:
    """TF-IDF of stop-word-free whitespace tokens, fitted on the lines it describes."""
    from topicflow.plans.training import stopword_free_tfidf

    words = inputs.stop_words(spark, tables)
    lines = inputs.labelled_corpus(spark, tables)
    model = Pipeline(stages=stopword_free_tfidf(words, num_features)).fit(lines)
    return tfidf_entries(model.transform(lines), "features", ["line_id"])


# ---------------------------------------------------------------- fixed corpus model


def naive_bayes(spark: SparkSession, tables: str) -> DataFrame:
    """Log priors and log term weights of naive Bayes fitted on all labelled lines."""
    from pyspark.ml.classification import NaiveBayesModel

    from topicflow.plans.models import find_stage

    model = inputs.corpus_model(spark, tables)
    return parameter_table(spark, find_stage(model, NaiveBayesModel))


def text_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus model's predictions for every labelled post."""
    model = inputs.corpus_model(spark, tables)
    return model.transform(inputs.labelled_posts(spark, tables)).select("label", "sentence", "prediction")


def labelled_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled posts with their integer label as DOUBLE."""
    return inputs.labelled_posts(spark, tables)


def class_keywords(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` words that most set each class apart: those with the largest
    (n_class + 1) / (n_rest + 1), where n_rest counts a word in all other classes."""
    words = word_tokens(inputs.labelled_corpus(spark, tables)).select("label", "class_name", F.explode("tokens").alias("word"))
    counts = words.groupBy("word", "label", "class_name").agg(F.count(F.lit(1)).alias("n_class"))
    by_word = counts.groupBy("word").agg(
        F.sum("n_class").alias("n"), F.collect_list(F.struct("label", "class_name", "n_class")).alias("classes")
    )
    counts = by_word.select("word", "n", F.inline("classes")).withColumn("n_rest", F.col("n") - F.col("n_class"))
    # Decimals tell apart ratios that doubles would round to the same value.
    ratio = (F.col("n_class") + 1).cast("decimal(31,18)") / (F.col("n_rest") + 1).cast("decimal(13,0)")
    order = Window.partitionBy("label").orderBy(ratio.desc(), F.desc("n_class"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("label", "class_name", "rank", "word", "n_class", "n_rest")
