"""Corpus rows and their labels.

A corpus line belongs to the class named by its folder (the path segment
before the file name). Hidden and temporary files (names starting with '.' or
'_') are skipped, as a text-folder reader skips them. The label of a class is
its position in the configured class list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest class list accepted; it is inlined into every task's expressions.
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class ClassList:
    """Ordered class names with their numeric labels."""

    positions: tuple[int, ...]
    names: tuple[str, ...]

    @property
    def labels(self) -> list[float]:
        return [float(p) for p in self.positions]

    def name_of(self, label: float) -> str:
        return self.names[self.positions.index(int(label))]

    def label_of(self, column: Column) -> Column:
        """Label of the class named by ``column``, null when it is not listed."""
        pairs = []
        for pos, name in zip(self.positions, self.names):
            pairs += [F.lit(name), F.lit(float(pos))]
        return F.try_element_at(F.create_map(*pairs), column)

    def as_frame(self, spark) -> DataFrame:
        rows = [(float(p), n) for p, n in zip(self.positions, self.names)]
        return spark.createDataFrame(rows, "label DOUBLE, class_name STRING")


def load_class_list(topic_classes: DataFrame, pos_col: str = "class_pos", name_col: str = "class_name") -> ClassList:
    """Read the (small, size-checked) class list, ordered by position.

    When a name is listed twice, its lowest position wins.
    """
    rows = (
        topic_classes.select(F.col(pos_col).cast("int"), F.col(name_col))
        .where(F.col(pos_col).isNotNull() & F.col(name_col).isNotNull())
        .orderBy(pos_col)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"class list longer than {MAX_CLASSES} entries")
    seen: dict[str, int] = {}
    for pos, name in rows:
        seen.setdefault(name, pos)
    ordered = sorted((pos, name) for name, pos in seen.items())
    return ClassList(tuple(p for p, _ in ordered), tuple(n for _, n in ordered))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def visible_lines(article_lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Corpus lines of ordinary files, with a ``class_name`` column from the folder."""
    path = F.col(path_col)
    name = file_name(path)
    return article_lines.where(~(name.startswith(".") | name.startswith("_"))).withColumn(
        "class_name", folder_name(path)
    )


def assign_labels(article_lines: DataFrame, classes: ClassList) -> DataFrame:
    """Lines of listed folders with ``label`` = the class position (DOUBLE).

    Lines of unlisted folders are left out; empty lines and copies stay.
    """
    lines = visible_lines(article_lines)
    return (
        lines.withColumn("label", classes.label_of(F.col("class_name")))
        .where(F.col("label").isNotNull())
        .select("line_id", "class_name", "sentence", "label")
    )


def index_labels(article_lines: DataFrame) -> DataFrame:
    """Labels from folder names by frequency: most lines first, ties by name.

    Every folder counts, listed or not. The ranking runs over the per-folder
    counts only (one row per folder), never over the lines.
    """
    counts = visible_lines(article_lines).groupBy("class_name").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.orderBy(F.col("n").desc(), F.col("class_name").asc())
    return counts.withColumn("label", (F.row_number().over(rank) - 1).cast("double"))


def folder_indexer(input_col: str = "class_name", output_col: str = "label"):
    """Pipeline stage with the same ranking as :func:`index_labels`: most
    frequent folder first, ties by name (a stock ``StringIndexer``)."""
    from pyspark.ml.feature import StringIndexer

    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc")


def binarize_labels(labelled: DataFrame, positive: float, label_col: str = "label") -> DataFrame:
    """``binary_label`` = 1.0 for the chosen class, 0.0 for every other."""
    return labelled.withColumn(
        "binary_label", (F.col(label_col) == F.lit(float(positive))).cast("double")
    )


def num_classes(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """Largest label + 1, the distinct label count, and whether labels have gaps."""
    return labelled.agg(
        (F.max(label_col) + 1).cast("int").alias("num_classes"),
        F.count_distinct(label_col).alias("distinct_labels"),
    ).withColumn("has_gaps", F.col("num_classes") != F.col("distinct_labels"))
