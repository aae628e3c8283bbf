"""Approximate nearest neighbours over posting lists of even size.

A bounded sample is clustered, splitting large clusters until all are of like size;
the centroids and a graph of their neighbours fit in memory. Every vector is
filed under its nearest centroid and, near a border, under further ones whose distance is
little more. A query walks the graph and searches all lists whose centroid isn't
much farther than the closest, however many these are. How much is "little" and "much"
is measured on the sample: of the settings that find enough true neighbours, the one that
compares the fewest vectors is taken. Lists
are dealt out in chunks, so no task ever holds a whole list that grew large,
and results are exact cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that clusters and distances are fitted on, and the most clusters made of them.
SAMPLE_VECTORS, MOST_LISTS = 20_000, 2_000
LIST_SIZE = 1_000
#: A vector is filed under up to COPIES centroids within one of BORDERS times the least distance.
COPIES, BORDERS = 4, (1.005, 1.02, 1.05, 1.1)
#: The share of true neighbours to find, measured on so many vectors of the sample.
RECALL, MEASURED = 0.97, 500
NEIGHBOURS = 16
#: Walks on the graph open all centroids within this many times the least distance, even where
#: fewer are wanted, so that they don't end at one that is merely closer than its neighbours.
OPENED = 1.15
CHUNK_VECTORS, CHUNK_QUERIES = 5_000, 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CentroidGraph:
    """Unit centroids, each linked with its nearest ones and a few far ones."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1 : NEIGHBOURS + 1]
        far = np.random.default_rng(3).integers(0, n, (n, 4))
        # A ring through all centroids, so that each can be reached from another.
        ring = (np.arange(n)[:, None] + [1, -1]) % n
        self.links = np.concatenate([near, far, ring], axis=1)
        self.entries = np.unique(np.linspace(0, n - 1, 8).astype(int))

    def within(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """The distances of each vector (rows) to the centroids (columns) within
        ``ratio`` times the least one; infinite for all others.

        The walk opens every such centroid that it sees, and all within OPENED, and
        ends when none is left unopened; their number has no limit.
        """
        cosines = np.full((len(vectors), len(self.centroids)), -2.0)
        opened = np.zeros(cosines.shape, bool)
        new = np.zeros(cosines.shape, bool)
        new[:, self.entries] = True
        while True:
            columns = np.flatnonzero(new.any(axis=0))
            found = vectors @ self.centroids[columns].T
            cosines[:, columns] = np.where(new[:, columns], found, cosines[:, columns])
            least = _distance(cosines.max(axis=1, keepdims=True))
            near = (_distance(cosines) <= max(ratio, OPENED) * least + 1e-6) & (cosines > -2)
            rows, places = np.nonzero(near & ~opened)
            if not len(rows):
                distances = np.where(near, _distance(cosines), np.inf)
                return np.where(distances <= ratio * least + 1e-6, distances, np.inf)
            opened |= near
            new[:] = False
            new[rows[:, None], self.links[places]] = True
            new &= cosines == -2


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of about ``lists`` clusters, none of much more than its share."""
    random, done, open_ = np.random.default_rng(11), [], [vectors]
    most = max(1.5 * len(vectors) / lists, 1)
    while open_:
        part = open_.pop()
        parts = min(8, round(len(part) * lists / len(vectors)))
        groups = [part]
        if len(part) > most and parts > 1:
            centres = part[random.choice(len(part), parts, replace=False)]
            for _ in range(8):
                nearest = (part @ centres.T).argmax(axis=1)
                centres = _unit(np.stack([part[nearest == i].sum(axis=0) + 1e-9 * centres[i] for i in range(parts)]))
            groups = [g for i in range(parts) if len(g := part[nearest == i])]
        if len(groups) == 1:  # small enough, or all alike
            done.append(part.sum(axis=0) + 1e-9 * part[0])
        else:
            open_ += groups
    return _unit(np.stack(done))


def cheapest_distances(centroids: np.ndarray, sample: np.ndarray, k: int) -> tuple[float, float]:
    """(border, reach): file vectors under centroids within ``border`` times the least
    distance, and search lists within ``reach`` times the least distance.

    For each border, the reach is the least that finds RECALL of the ``k`` nearest
    of MEASURED vectors within the unit vectors of ``sample``.
    """
    copies = min(COPIES, len(centroids))
    lists = np.empty((len(sample), copies), np.int64)
    away = np.empty(lists.shape)
    for start in range(0, len(sample), 1024):
        distances = _distance(sample[start : start + 1024] @ centroids.T)
        lists[start : start + 1024] = np.argsort(distances, axis=1)[:, :copies]
        away[start : start + 1024] = np.take_along_axis(distances, lists[start : start + 1024], axis=1)

    asked = np.random.default_rng(13).permutation(len(sample))[:MEASURED]
    cosines = sample[asked] @ sample.T
    cosines[np.arange(len(asked)), asked] = -2
    nearest = np.argsort(-cosines, axis=1)[:, : min(k, len(sample) - 1)]
    ratios = _distance(sample[asked] @ centroids.T)
    ratios /= np.maximum(ratios.min(axis=1, keepdims=True), 1e-6)
    settings = []
    for border in BORDERS:
        filed = away <= border * away[:, :1] + 1e-6
        to_lists = ratios[np.arange(len(asked))[:, None, None], lists[nearest]]
        needed = np.where(filed[nearest], to_lists, np.inf).min(axis=2)
        reach = max(1.0, float(np.quantile(needed, RECALL, method="higher"))) if needed.size else 1.0
        compared = ((ratios <= reach) @ np.bincount(lists[filed], minlength=len(centroids))).sum()
        settings.append((int(compared), border, reach))
    return min(settings)[1:]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _file(graph: CentroidGraph, id_name: str, lists_of: Callable[..., tuple[np.ndarray, np.ndarray]], ratio: float):
    """Repeat each vector for its lists: ``lists_of`` gives pairs of a row and a list
    within ``ratio`` times the least distance."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                rows, lists = lists_of(graph, _unit(_matrix(part["vector"])), ratio)
                for at in range(0, len(rows), 16_384):
                    taken = pa.array(rows[at : at + 16_384])
                    yield pa.RecordBatch.from_arrays(
                        [part[id_name].take(taken), pa.array(lists[at : at + 16_384]), part["vector"].take(taken)],
                        [id_name, "list", "vector"],
                    )

    return file


def _lists_to_join(graph: CentroidGraph, vectors: np.ndarray, border: float) -> tuple[np.ndarray, np.ndarray]:
    distances = graph.within(vectors, border)
    lists = np.argsort(distances, axis=1, kind="stable")[:, :COPIES]
    rows, places = np.nonzero(np.isfinite(np.take_along_axis(distances, lists, axis=1)))
    return rows, lists[rows, places]


def _lists_to_search(graph: CentroidGraph, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.isfinite(graph.within(vectors, reach)))


def _search_chunk(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if len(queries) and len(vectors):
            asked, ids = np.array(queries["query_id"]), np.array(vectors["vec_id"])
            order = np.argsort(ids, kind="stable")
            ids, held = ids[order], _matrix(vectors["vector"])[order]
            wanted, unit = _matrix(queries["vector"]), _unit(held).T
            for start in range(0, len(asked), 256):
                cosines = np.round(_unit(wanted[start : start + 256]) @ unit, 12)
                cosines[asked[start : start + 256, None] == ids] = -2
                # Stable and by ascending id: of equal cosines the smaller id wins.
                best = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
                rows, places = np.repeat(np.arange(len(best)), best.shape[1]), best.reshape(-1)
                other = cosines[rows, places] > -2
                rows, places = rows[other] + start, places[other]
                a, b = wanted[rows], held[places]
                exact = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
                out.append(np.rec.fromarrays([asked[rows], ids[places], exact], names="query_id,vec_id,score"))
        found = np.concatenate(out) if out else np.rec.fromarrays([[], [], []], dtype="i8,i8,f8", names="query_id,vec_id,score")
        return pa.table({name: pa.array(np.ascontiguousarray(found[name])) for name in ("query_id", "vec_id", "score")})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, vector) for each of ``queries``
    (query_id, vector): query_id, rank from 1, vec_id, score (cosine).

    A vector with the id of the query is never its result. Equal cosines are ranked by
    id. Vectors without a direction (null, zero, or with a component that is
    null or not finite) and rows without an id take no part. Rows that repeat an
    id count as one. All vectors have the same length.
    """
    spark = vectors.sparkSession
    as_doubles = F.col("vector").cast("array<double>")
    vectors = vectors.select(F.col("vec_id").cast("bigint"), as_doubles.alias("vector")).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    queries = queries.select(F.col("query_id").cast("bigint"), as_doubles.alias("vector")).where(usable(F.col("vector")) & F.col("query_id").isNotNull())
    n = vectors.count()
    if not n:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")

    steps = 1_000_000
    share = min(steps, SAMPLE_VECTORS * steps // n + 1)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(steps)) < share).select("vector").toArrow()
    sample = _matrix(sample["vector"] if len(sample) else vectors.limit(1).toArrow()["vector"])
    sample = _unit(sample)
    # Clusters fit the vectors they were made of better than others, so others are measured.
    graph = CentroidGraph(balanced_centroids(sample[::2], min(MOST_LISTS, -(-n // LIST_SIZE))))
    border, reach = cheapest_distances(graph.centroids, sample[1::2], k)

    filed = vectors.mapInArrow(_file(graph, "vec_id", _lists_to_join, border), "vec_id BIGINT, list BIGINT, vector ARRAY<DOUBLE>")
    asked = queries.mapInArrow(_file(graph, "query_id", _lists_to_search, reach), "query_id BIGINT, list BIGINT, vector ARRAY<DOUBLE>")

    def chunks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / size).alias(name))

    sizes = F.broadcast(  # one row per list
        chunks(filed, CHUNK_VECTORS, "v_chunks").join(chunks(asked, CHUNK_QUERIES, "q_chunks"), "list")
    )
    v_chunk = F.pmod(F.xxhash64("vec_id"), F.col("v_chunks")).alias("v_chunk")
    q_chunk = F.pmod(F.xxhash64("query_id"), F.col("q_chunks")).alias("q_chunk")

    def all_of(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1))

    filed = filed.join(sizes, "list").select("list", v_chunk, all_of("q_chunks").alias("q_chunk"), "vec_id", "vector")
    asked = asked.join(sizes, "list").select("list", all_of("v_chunks").alias("v_chunk"), q_chunk, "query_id", "vector")
    chunk = ["list", "v_chunk", "q_chunk"]
    found = asked.groupBy(*chunk).cogroup(filed.groupBy(*chunk)).applyInArrow(
        _search_chunk(k), "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
