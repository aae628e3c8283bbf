"""Corpus sources: class folders of text files and labelled text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_class_folders(spark: SparkSession, prefix: str, class_names: Sequence[str]) -> DataFrame:
    """Read ``<prefix>/<class>/`` folders in one scan: class_name, sentence and
    path (``<class>/<file>``) of each text line.

    Hidden and temporary files (names starting with '.' or '_') are skipped by
    the file source. Lines end at '\\n' only; empty lines are kept as ''. The
    class comes from the folder of each file. Listed folders that do not exist
    are simply absent (the glob matches the ones that do).
    """
    if not class_names:
        raise ValueError("no classes to read")
    pattern = f"{prefix.rstrip('/')}/{{{','.join(class_names)}}}"
    lines = spark.read.option("lineSep", "\n").text(pattern)
    # Paths are percent-encoded, but a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(
        F.regexp_extract(path, r"([^/]+)/[^/]*$", 1).alias("class_name"),
        F.col("value").alias("sentence"),
        F.regexp_extract(path, r"([^/]+/[^/]*)$", 1).alias("path"),
    )


def keyed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (class_name, sentence, path) with a repeatable ``line_id``.

    The id is a hash of the file's name within its class folder, the text, and the copy's number
    among equal lines of that file, so it doesn't depend on how files are
    split over tasks. Equal lines are counted before they are shuffled.
    """
    copies = lines.groupBy("path", "class_name", "sentence").agg(F.count(F.lit(1)).alias("n"))
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
    return numbered.select(F.xxhash64("path", "sentence", "copy").alias("line_id"), "path", "sentence")


def labelled_texts(df: DataFrame, label_col: str = "label", text_col: str = "sentence") -> DataFrame:
    """An already labelled text table with its integer label cast to DOUBLE."""
    return df.select(F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("sentence"))
