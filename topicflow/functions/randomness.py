"""Repeatable pseudo-random draws keyed on a row id.

Spark's ``rand`` and ``randomSplit`` depend on partitioning and so change when
a task is retried on other input splits. These expressions hash a salted row
key with MD5 instead, so every run and every partitioning gives the same
choice, and the same expression can be written in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def salted_md5(key: Column | str, salt: str) -> Column:
    """Hex MD5 of ``salt || key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(salt), key_col.cast("string")))


def hash_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """An integer in ``[0, buckets)`` drawn from the first 32 bits of the MD5."""
    first32 = F.conv(F.substring(salted_md5(key, salt), 1, 8), 16, 10).cast("bigint")
    return F.pmod(first32, F.lit(buckets)).cast("int")


def split_bucket(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Percent bucket 0..99 that decides the train/test split."""
    return hash_bucket(key, f"{seed}:", 100)


def fold_of(key: Column | str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Cross-validation fold 0..num_folds-1, uniform and not stratified."""
    return hash_bucket(key, f"fold:{seed}:", num_folds)


def sample_order(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hex string whose order is a uniform random permutation of the keys."""
    return salted_md5(key, f"sample:{seed}:")


def hex_threshold(fraction: float) -> str:
    """Smallest 8-hex-digit prefix bound keeping about ``fraction`` of rows.

    A row is kept when ``substr(sample_order, 1, 8) < bound``. A fraction of 1
    or more keeps everything ('g' sorts after every hex digit).
    """
    if fraction >= 1.0:
        return "g"
    value = max(0, int(fraction * (1 << 32)))
    return f"{value:08x}"
