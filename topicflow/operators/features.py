"""Feature builders and their long-form reports.

Builders return stock ``pyspark.ml`` stages (``HashingTF``, ``IDF``,
``CountVectorizerModel``), so fitted pipelines save and load as they are.
Reports turn vectors into ``(row, index, value)`` rows with ``unwrap_udt`` and
``explode`` inside the JVM; no feature vector is ever densified.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, IDFModel, VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.vectors import explode_vector

# Largest vocabulary accepted for a top-k term vectorizer (it is shipped to tasks).
MAX_VOCABULARY = 1_000_000


def hashing_tf(num_features: int, input_col: str = "tokens", output_col: str = "features") -> HashingTF:
    """Token counts per bucket; bucket = MurmurHash3 x86_32 (seed 42) of the
    token's UTF-8 bytes, non-negative modulo ``num_features``."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features, binary=False)


def idf(input_col: str = "tf", output_col: str = "features") -> IDF:
    """Weights ``ln((N + 1) / (df + 1))``; features become ``tf * idf``."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0)


def hashed_counts(tokens: DataFrame, num_features: int, key: str, tokens_col: str = "tokens") -> DataFrame:
    """One row per (row, bucket) with a positive count: key, bucket, count."""
    vectors = hashing_tf(num_features, tokens_col, "_tf").transform(tokens)
    out = explode_vector(vectors, "_tf", [key], "bucket", "_count")
    return out.select(key, "bucket", F.col("_count").cast("bigint").alias("count"))


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """The fitted document frequencies and weights: bucket, df, idf.

    Only buckets seen in at least one document are listed. The table has the
    size of the model (one row per bucket), never of the data.
    """
    import pandas as pd

    doc_freq = model.docFreq
    weights = model.idf.toArray()
    seen = [i for i, d in enumerate(doc_freq) if d > 0]
    frame = pd.DataFrame(
        {
            "bucket": pd.Series(seen, dtype="int32"),
            "df": pd.Series([doc_freq[i] for i in seen], dtype="int64"),
            "idf": pd.Series([float(weights[i]) for i in seen], dtype="float64"),
        }
    )
    return spark.createDataFrame(frame, "bucket INT, df BIGINT, idf DOUBLE")


def top_terms(tokens: DataFrame, k: int, tokens_col: str = "tokens") -> list[str]:
    """The ``k`` terms with the largest total count, ties by term (byte order).

    A word count with map-side combining, then a top-k (no global sort).
    """
    if k > MAX_VOCABULARY:
        raise ValueError(f"vocabulary size above {MAX_VOCABULARY}")
    counts = (
        tokens.select(F.explode(F.col(tokens_col)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k).collect()
    return [r["term"] for r in top]


class TopTermsVectorizer(Estimator, HasInputCol, HasOutputCol):
    """Counts of the ``vocabSize`` most frequent terms, with stable tie order.

    Fits a stock ``CountVectorizerModel`` whose vocabulary is ordered by count
    (descending) and then by term, so equal counts never reorder between runs.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "number of terms kept", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "tokens", outputCol: str = "features", vocabSize: int = 100):
        super().__init__()
        self._setDefault(vocabSize=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab = top_terms(dataset, self.getOrDefault(self.vocabSize), self.getInputCol())
        return CountVectorizerModel.from_vocabulary(
            vocab, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )


def vocabulary_counts(tokens: DataFrame, vocabulary: list[str], key: str, tokens_col: str = "tokens") -> DataFrame:
    """One row per (row, vocabulary term present): key, term, term_index, count."""
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens_col, outputCol="_cv")
    vectors = model.transform(tokens)
    out = explode_vector(vectors, "_cv", [key], "term_index", "_count")
    vocab = F.array(*[F.lit(t) for t in vocabulary])
    return out.select(
        key,
        F.element_at(vocab, F.col("term_index") + 1).alias("term"),
        F.col("term_index").cast("int").alias("term_index"),
        F.col("_count").cast("bigint").alias("count"),
    )


def tfidf_entries(vectors: DataFrame, vector_col: str, keep: list[str]) -> DataFrame:
    """One row per stored TF-IDF entry: the kept columns, bucket, weight."""
    return explode_vector(vectors, vector_col, keep, "bucket", "weight")


class UsedFeatureSlicer(Estimator, HasInputCol, HasOutputCol):
    """Keep only the vector positions that occur in the fitting rows.

    Tree learners bin every feature of every row densely, so a wide hashed
    space (say 262,144 buckets) costs width x rows memory even though most
    buckets never occur. Positions absent from the training rows carry no
    information for a split. The fitted model is a stock ``VectorSlicer``;
    the index list is at most the vector width.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "used_features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        from topicflow.functions.vectors import vector_entries

        used = (
            dataset.select(F.explode(vector_entries(self.getInputCol())).alias("e"))
            .where(F.col("e.value") != 0.0)
            .select(F.col("e.index").alias("i"))
            .distinct()
            .orderBy("i")
            .collect()
        )
        indices = [r["i"] for r in used] or [0]
        return VectorSlicer(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), indices=indices)
