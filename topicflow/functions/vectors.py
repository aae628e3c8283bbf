"""Long (row, index, value) form of ML vectors, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_entries(vector: Column | str) -> Column:
    """Array of ``struct(index INT, value DOUBLE)`` for the stored entries.

    Sparse vectors give their stored entries; dense vectors give every
    position. ``unwrap_udt`` exposes the vector's storage struct in the JVM.
    """
    raw = F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)
    dense_positions = F.sequence(F.lit(0), F.greatest(F.size(raw["values"]) - 1, F.lit(-1)))
    indices = F.when(raw["type"] == 0, raw["indices"]).otherwise(
        F.when(F.size(raw["values"]) > 0, dense_positions).otherwise(F.array().cast("array<int>"))
    )
    zipped = F.arrays_zip(indices.alias("index"), raw["values"].alias("value"))
    return zipped.cast("array<struct<index:int,value:double>>")


def explode_vector(df: DataFrame, vector: str, keep: list[str], index_name: str, value_name: str) -> DataFrame:
    """One row per stored vector entry, keeping the ``keep`` columns."""
    entry = F.explode(vector_entries(vector)).alias("_entry")
    return df.select(*keep, entry).select(
        *keep,
        F.col("_entry.index").alias(index_name),
        F.col("_entry.value").alias(value_name),
    )


def vector_max(vector: Column | str) -> Column:
    """Largest element of a vector (all positions, zeros included)."""
    from pyspark.ml.functions import vector_to_array

    return F.array_max(vector_to_array(F.col(vector) if isinstance(vector, str) else vector))
