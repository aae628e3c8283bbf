"""Text feature stages: word and whitespace tokens, stop words, cleaning.

All stages are stock ``pyspark.ml`` transformers, so a fitted pipeline that
uses them saves and loads with no extra code and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and '_' (Java's \w).
WORD_PATTERN = r"\w+"

# Largest stop-word list accepted; the list is shipped inside every task.
MAX_STOP_WORDS = 100_000


def word_tokenizer(input_col: str = "sentence", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-case the text, then emit every maximal ``\\w+`` run in order."""
    return RegexTokenizer(
        inputCol=input_col,
        outputCol=output_col,
        pattern=WORD_PATTERN,
        gaps=False,
        toLowercase=True,
        minTokenLength=1,
    )


def whitespace_tokenizer(input_col: str = "sentence", output_col: str = "tokens") -> Tokenizer:
    """Lower-case the text and cut it at every single whitespace character.

    Leading or repeated whitespace gives empty tokens, trailing empties are
    dropped, and ``""`` gives ``[""]``.
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(
    words: Sequence[str], input_col: str = "tokens", output_col: str = "filtered"
) -> StopWordsRemover:
    """Drop tokens equal to a stop word, ignoring case; order and repeats stay."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=list(words),
        caseSensitive=False,
        locale="en_US",
    )


def collect_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Bring a stop-word table to the driver as a list, checking its size.

    Duplicates are removed here; case is handled by the remover.
    """
    rows = (
        stop_words.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list longer than {MAX_STOP_WORDS} entries")
    return sorted(r[0] for r in rows)


def tokenize_words(df: DataFrame, input_col: str = "sentence", output_col: str = "tokens") -> DataFrame:
    return word_tokenizer(input_col, output_col).transform(df)


def tokenize_whitespace(df: DataFrame, input_col: str = "sentence", output_col: str = "tokens") -> DataFrame:
    return whitespace_tokenizer(input_col, output_col).transform(df)


def remove_stopwords(
    df: DataFrame, words: Sequence[str], input_col: str = "tokens", output_col: str = "filtered"
) -> DataFrame:
    return stop_words_remover(words, input_col, output_col).transform(df)


def clean_text(
    df: DataFrame, words: Sequence[str], input_col: str = "sentence", output_col: str = "clean"
) -> DataFrame:
    """Lower-case word tokens without stop words, joined by single spaces."""
    tokens = "_clean_tokens"
    kept = "_clean_kept"
    out = remove_stopwords(tokenize_words(df, input_col, tokens), words, tokens, kept)
    return out.withColumn(output_col, F.array_join(F.col(kept), " ")).drop(tokens, kept)


def non_null_text(column: str) -> Column:
    """The text to score: a missing sentence is scored as empty text."""
    return F.coalesce(F.col(column), F.lit(""))
