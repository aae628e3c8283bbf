"""Tell the language of a text by its words, and unknown words by their parts.

For each language the model has the log frequency of the words of a labelled
sample, and of the character n-grams of these words, from five characters down
to one. A known word scores by its own frequencies. An unknown word scores by
its longest n-grams that are known in any language. The text's language is the
one with the highest sum.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.labelled_samples import sample_per_label
from topicflow.llm.shared_tables import written

#: Letters and the numbers that aren't decimal digits, such as superscripts and fractions.
_LETTERS_AND_NUMBERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
#: Documents of each language that the model learns from.
SAMPLE_DOCS = 3000
#: Words and n-grams that occur less often in the sample are forgotten.
LEAST_COUNT = 3
_REMEMBERED = 500_000


def words_of(text: str) -> list[str]:
    """The runs of letters in ``text``, in order."""
    runs = _LETTERS_AND_NUMBERS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return [word for run in runs for word in "".join(c if c.isalpha() else " " for c in run).split()]


class LanguageModel:
    """Log frequencies by language: ``words`` and ``grams`` map a string to its
    counts, ``languages`` names the places of the counts."""

    def __init__(self, languages: list[str], words: dict[str, list[int]], grams: dict[str, list[int]]):
        self.languages = languages
        self._words = self._logs(words)
        self._grams = self._logs(grams)

    def _logs(self, counts: dict[str, list[int]]) -> dict[str, np.ndarray]:
        """Log share of each string among those of its length class, add-half smoothed."""
        if not counts:
            return {}
        table = np.array(list(counts.values()), np.float64) + 0.5
        return dict(zip(counts, np.log(table / table.sum(axis=0)).astype(np.float32), strict=True))

    def word_scores(self, word: str) -> np.ndarray:
        known = self._words.get(word)
        if known is not None:
            return known
        marked = f"^{word}$"
        for size in range(LONGEST_GRAM, 0, -1):
            found = [s for i in range(len(marked) - size + 1) if (s := self._grams.get(marked[i : i + size])) is not None]
            if found:
                return np.sum(found, axis=0) / size
        return np.zeros(len(self.languages), np.float32)


class _Scores(dict):
    """Row of each word in ``table``; new words are scored when first met."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self.table = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self._model.word_scores(word)
        self[word] = row
        return row


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), of which rows without a text or
    language don't count. What reaches the driver is bounded by ``sample_docs``."""
    sample = sample_per_label(docs.where("text IS NOT NULL").select("doc_id", "text", "lang"), "lang", sample_docs)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("part")
    words = written(sample.select("lang", words).groupBy("lang", "part").count(), "word-counts")
    marked = F.concat(F.lit("^"), "part", F.lit("$"))
    grams = F.flatten(
        F.array(
            *(
                F.transform(F.sequence(F.lit(1), F.length("part") + 3 - n), lambda i, n=n: F.substring(F.col("marked"), i, F.lit(n)))
                for n in range(1, 4)
            ),
            *(
                F.when(
                    F.length("part") + 2 >= n,
                    F.transform(F.sequence(F.lit(1), F.length("part") + 3 - n), lambda i, n=n: F.substring(F.col("marked"), i, F.lit(n))),
                ).otherwise(F.array().cast("array<string>"))
                for n in range(4, LONGEST_GRAM + 1)
            ),
        )
    )
    grams = words.withColumn("marked", marked).select("lang", "count", F.explode(grams).alias("part"))
    tables, languages = [], sorted(r[0] for r in words.select("lang").distinct().collect())
    for parts in (words, grams.groupBy("lang", "part").agg(F.sum("count").alias("count"))):
        counts: dict[str, list[int]] = {}
        for lang, part, n in parts.where(F.col("count") >= LEAST_COUNT).select("lang", "part", "count").collect():
            counts.setdefault(part, [0] * len(languages))[languages.index(lang)] = n
        tables.append(counts)
    return LanguageModel(languages, *tables)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) with lang_pred and score, its probability.

    The whole text counts. Texts that are null or have no letter get ``und``
    and score 0, as do all texts if the model has no language. Equal sums go to
    the language that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = _Scores(model)
        for batch in batches:
            langs, sure = [], []
            for text in batch["text"]:
                words = words_of((text.as_py() or "").lower())
                if not words or not model.languages:
                    langs.append("und")
                    sure.append(0.0)
                    continue
                if len(scores) > _REMEMBERED:
                    scores = _Scores(model)
                rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                sums = scores.table[rows].sum(axis=0, dtype=np.float64)
                best = int(sums.argmax())
                langs.append(model.languages[best])
                sure.append(1 / sum(math.exp(max(s - sums[best], -700)) for s in sums))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(sure, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE")
