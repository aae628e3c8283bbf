"""Whitening against numpy's double-precision solver, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm.embedding_whitening import eigenvectors, fixed_point, whiten


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 9, 40), np.r_[3 + np.arange(20) * 1e-9, np.linspace(4, 5, 20)], np.r_[np.ones(20), np.zeros(20)], np.zeros(40)],
)
def test_eigenvectors_are_exact_also_in_clusters(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.abs(matrix.astype(np.longdouble) @ vectors - vectors * found).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15
    assert (np.diff(found) <= 0).all() and np.abs(found - np.sort(values)[::-1]).max() < 1e-13


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    vectors += [vectors[0]] * 150  # a third of all rows are copies
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id BIGINT, v ARRAY<DOUBLE>, component INT")
    found = whiten(rows.select("vec_id", "component", fixed_point(F.col("v")).alias("x")), components=3).collect()
    assert len(found) == 3 * len(vectors)

    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1]
    table = np.zeros((len(vectors), 3))
    for row in found:
        table[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == n and row["identity_error"] < 1e-12
        assert row["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[row["vec_id"]], sums, strict=True))
        assert math.isclose(row["explained"], values[-row["component"]] / values.sum(), rel_tol=1e-9)
    signs = np.sign((table * expected[:, :3]).sum(axis=0))
    assert np.allclose(table, expected[:, :3] * signs, atol=1e-9)


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id BIGINT, x ARRAY<BIGINT>")
    assert {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in whiten(same).collect()} == {(1, 0, 0.0, 0.0)}
    assert whiten(same.limit(0)).count() == 0
