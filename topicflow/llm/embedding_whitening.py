"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are fixed-point numbers, so their sums and products are whole numbers
that doubles hold exactly: the covariance is the same however the rows are
dealt out. Every task multiplies its own rows; Spark adds up the matrices,
whose size depends on the dimension alone.

The eigenvectors start in single precision and are corrected by matrix
products in extended precision (Ogita and Aishima's iteration). Eigenvalues too
close to be told apart at that stage form a cluster, which is solved as a small
problem of its own after its mean is taken off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.shared_tables import written

#: Vectors with an entry beyond this are taken for damaged.
LARGEST_ENTRY = 2.0**40
_MOST_STEPS = 30
#: Eigenvalues are told apart if their distance is so many times the present error.
_CLEAR_GAP = 1000


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry as the whole number floor(scale * entry) + offset; null for
    vectors that are null or empty or hold a null, non-finite or damaged entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)) & ~F.isnan(c))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset)
    return F.when(usable & (F.size(vector) > 0), whole)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a symmetric matrix."""
    a = matrix.astype(np.longdouble)
    norm = np.abs(a).sum(axis=1).max()
    if not norm:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / norm
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    identity = np.eye(len(a), dtype=np.longdouble)
    least, found = np.inf, (np.diag(a), x)
    for _ in range(_MOST_STEPS):
        skew = identity - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(skew))
        rest = s - np.diag(values)
        error = np.linalg.norm(rest.astype(float)) + np.linalg.norm(skew.astype(float))
        if error < least:
            least, found = error, (values, x)
        elif least < 1e-15:
            break
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > _CLEAR_GAP * error
        step = np.where(apart, (s + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ step
        x = _solve_clusters(a, x, values, _CLEAR_GAP * error)
    values, x = found
    order = np.argsort(-values, kind="stable")
    return values[order] * norm, x[:, order]


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, width: float) -> np.ndarray:
    """Turn the vectors of eigenvalues that lie within ``width`` of the next one, so that they fit ``a``."""
    order = np.argsort(values)
    for members in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1):
        if len(members) > 1:
            part = x[:, members]
            small = part.T @ a @ part
            small -= np.diag(small).mean() * (part.T @ part)
            small = (small + small.T) / 2
            size = np.abs(small).max() or 1
            turn = np.linalg.eigh((small / size).astype(float))[1].astype(np.longdouble)
            turn += turn @ (np.eye(len(turn)) - turn.T @ turn) / 2  # orthogonal to extended precision
            x[:, members] = part @ turn
    return x


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the given ``sums``; ``axes`` has one column per
    component: the unit eigenvector divided by its standard deviation."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, in whole numbers."""
        centre = self.sums // self.n
        return (x - centre) * self.n - (self.sums - centre * self.n)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.n @ self.axes


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], of: str) -> np.ndarray:
    """The sum over all batches of the matrix that ``partial`` makes of a batch's vectors ``x``."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = partial(_vectors(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "cells": total.tolist()})

    cells = rows.select("x").mapInArrow(per_task, f"row INT, cells ARRAY<{of}>").select("row", F.posexplode("cells"))
    found = cells.groupBy("row", "pos").agg(F.sum("col").alias("cell")).toPandas().sort_values(["row", "pos"])
    return found["cell"].to_numpy().reshape(found["row"].max() + 1, -1)


def fit(distinct: DataFrame, components: int) -> tuple[Whitening, float]:
    """The whitening of the vectors ``x`` of ``distinct``, at least one, and the
    largest difference between their whitened covariance and the identity."""
    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0, keepdims=True), "BIGINT")[0]
    centre = np.round(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(float)
        return centred.T @ centred

    shift = (sums - centre * n).astype(np.longdouble) / n
    covariance = _summed(distinct, products, "DOUBLE").astype(np.longdouble) / n - np.outer(shift, shift)
    values, vectors = eigenvectors(covariance)
    values, vectors = values[:components], vectors[:, :components]
    total = np.trace(covariance)
    varies = values > total * 1e-15
    axes = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), 0).astype(float)
    explained = np.where(varies, values / (total or 1), 0).astype(float)
    whitening = Whitening(n, sums, axes, explained)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        z = whitening.apply(x)
        return z.T @ z

    error = np.abs(_summed(distinct, whitened_products, "DOUBLE") / n - np.diag(varies.astype(float))).max()
    return whitening, float(error)


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """The largest ``components`` of every row of ``rows`` (vec_id, x).

    ``x`` comes from :func:`fixed_point`. The components are fitted to each
    distinct vector once, so copies weigh no more than single rows. Gives for each row and
    component: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (squared
    distance of n * x from the sum of all, null if too large for a long), whitened, explained (share of the variance) and
    identity_error. A component without variance is 0 everywhere. Rows with null ``x``
    and rows whose length isn't the most common one are left out; so an empty table gives no rows.
    """
    rows = rows.select("vec_id", "x").where("x IS NOT NULL")
    schema = "component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    key = rows.schema["vec_id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], f"vec_id {key}, {schema}")
    rows = rows.where(F.size("x") == lengths["length"])
    whitening, identity_error = fit(written(rows.select("x").distinct(), "distinct-vectors"), components)
    k = whitening.axes.shape[1]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch["x"])
            offsets = whitening.offsets(x)
            fits = (offsets.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((offsets**2).sum(axis=1), mask=~fits)
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(row)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(row), whitening.n),
                    "deviation": deviation.take(pa.array(row)),
                    "whitened": whitening.apply(x).ravel(),
                    "explained": np.tile(whitening.explained, len(x)),
                    "identity_error": np.full(len(row), identity_error),
                }
            )

    return rows.mapInArrow(transform, f"vec_id {key}, {schema}")
