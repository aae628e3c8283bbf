"""Find documents that are copies or near copies of one another.

Two documents are linked if the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form groups. Links are
proposed by circulant MinHash and confirmed on the full sets.

Circulant MinHash needs two permutations for any number of signature
coordinates: the first scatters the shingles over a circle, the second ranks
the places of the circle, and each coordinate is the lowest rank after turning
the circle by one more place. Bands of the signature put similar documents
into common buckets.

Large groups of copies never meet in one task, nor are all their pairs made:

1. Documents with equal shingle sets are one class from the start.
2. In each bucket all classes are compared with one member, the hub. Groups
   found so far are merged, and other hubs are drawn for what is left.
3. What shares a bucket but still lies in different groups is mostly texts with
   a common passage. With the shingles of each set in order of rarity, all that two
   sets share stands from their first common one on. So a pair is compared only if
   both sets have enough shingles left there. A set that has too few left even for
   the smallest set of another group has no partner under that shingle and goes
   before any pairs are made. The others are compared with that smallest set
   first, which joins texts of little more than one passage into one group.
4. Only what still lies in different groups then is compared pair by pair, and one of
   the two must lie outside the largest group with that shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm import byte_words
from topicflow.llm.connected_components import connected_components
from topicflow.llm.shared_tables import written

#: 42 bands of 6 coordinates miss a pair of similarity 0.8 about 3 times in a million.
BANDS, BAND_ROWS = 42, 6
PLACES = 1 << 20
HUB_ROUNDS = 2
SMALLEST_SET_ROUNDS = 2

_SIGNED = "doc_id BIGINT, n_shingles BIGINT, set_1 BIGINT, set_2 BIGINT, bands ARRAY<BIGINT>"


def _ranks() -> np.ndarray:
    """For each place, the ranks of the places that follow it on the circle."""
    ranks = np.random.default_rng(7).permutation(PLACES).astype(np.int32)
    width = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: width - 1]]), width)


def signatures(shingles: np.ndarray, firsts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """One row of signature coordinates for each set; ``firsts`` as in
    :func:`byte_words.shingles`."""
    places = (byte_words.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    out = np.full((len(firsts) - 1, ranks.shape[1]), PLACES, np.int32)
    filled = np.flatnonzero(np.diff(firsts))
    for at in range(0, len(places), 4096):
        stop = min(at + 4096, len(places))
        low, high = np.searchsorted(firsts[filled + 1], at, "right"), np.searchsorted(firsts[filled], stop, "left")
        sets = filled[low:high]
        lowest = np.minimum.reduceat(ranks[places[at:stop]], np.maximum(firsts[sets] - at, 0), axis=0)
        out[sets] = np.minimum(out[sets], lowest)
    return out


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks()
        for batch in batches:
            for start, stop in byte_words.slices(batch["text"]):
                part = batch.slice(start, stop - start)
                grams, firsts = byte_words.shingles(*byte_words.lower_words(part["text"]), size)
                n = np.diff(firsts)
                sums = [
                    np.diff(np.concatenate([[np.uint64(0)], np.cumsum(byte_words.mix(grams ^ np.uint64(seed)))])[firsts])
                    for seed in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A35)
                ]
                rows = signatures(grams, firsts, ranks).astype(np.uint64).reshape(len(part), BANDS, BAND_ROWS)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(part), BANDS))
                for i in range(BAND_ROWS):
                    keys = byte_words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1).view(np.int64))
                )
                empty = n == 0
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), *(pa.array(s.view(np.int64), mask=empty) for s in sums), bands],
                    ["doc_id", "n_shingles", "set_1", "set_2", "bands"],
                )

    return sign


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in byte_words.slices(batch["text"]):
                part = batch.slice(start, stop - start)
                grams, firsts = byte_words.shingles(*byte_words.lower_words(part["text"]), size)
                found = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], found], ["doc_id", "shingles"])

    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(one, "a").join(other, "b").withColumn("shared", shared)
    return both.where(F.col("shared") * 100 >= (F.size("of_a") + F.size("of_b") - F.col("shared")) * percent).select("a", "b")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, n, group, left): of each set, those of its rarest shingles
    that another set has too, and how many of its ``n`` shingles are left from
    that one on, in order of rarity.

    All but ``percent`` of the shingles and one more are looked at: sets that are similar
    enough have their first common shingle among these.
    """
    sets = sets.select("id", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = sets.groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1")
    shared = sets.join(common, "shingle").groupBy("id", "group", "n").agg(
        F.sort_array(F.collect_list(F.struct("held_by", "shingle"))).alias("shared")
    )
    looked_at = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    own = F.col("n") - F.size("shared")  # rarer than all others, but in no other set
    shared = shared.withColumn("own", own).where(looked_at > F.col("own"))
    rarest = F.slice("shared.shingle", F.lit(1), (looked_at - F.col("own")).cast("int"))
    rare = shared.select("id", "group", "n", "own", F.posexplode(rarest).alias("at", "shingle"))
    left = F.col("n") - F.col("own") - F.col("at")
    return written(rare.select("id", "group", "n", left.alias("left"), "shingle"), "rare-shingles")


def _can_be_alike(left: Column, n: Column, n_other: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough with ``left`` shingles in common:
    a similarity of t takes t / (1 + t) of both sizes together."""
    alike = left * (100 + percent) >= (n + n_other) * percent
    return alike & (F.least(n, n_other) * 100 >= F.greatest(n, n_other) * percent)


def with_smallest_other(rare: DataFrame, percent: int) -> DataFrame:
    """The rows of ``rare`` (see :func:`_rarest_shingles`) that can have a partner of
    another group under their shingle, with the smallest set of another group there
    as ``smallest`` (n, id, left)."""
    of_groups = rare.groupBy("shingle", "group").agg(F.min(F.struct("n", "id", "left")).alias("set"))
    place = F.row_number().over(Window.partitionBy("shingle").orderBy("set"))
    two = of_groups.withColumn("place", place).where("place <= 2").groupBy("shingle")
    two = two.agg(F.min(F.struct("set", "group")).alias("first"), F.max("set").alias("second"), F.count("*").alias("groups"))
    smallest = F.when(F.col("group") == F.col("first.group"), F.col("second")).otherwise(F.col("first.set"))
    rows = rare.join(two.where("groups = 2"), "shingle").withColumn("smallest", smallest)
    # Larger sets than the smallest leave less room, so this drops no pair.
    enough = F.col("left") * (100 + percent) >= (F.col("n") + F.col("smallest.n")) * percent
    return rows.where(enough).select("shingle", "id", "n", "group", "left", "smallest")


def pairs_of_groups(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets in different groups that share a shingle of ``rare``
    and can be similar enough."""
    sizes = rare.groupBy("shingle", "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("groups"))
    outside = rare.join(largest.where("groups > 1"), "shingle").where(F.col("group") != F.col("largest"))
    other = rare.select("shingle", *(F.col(name).alias(f"{name}_other") for name in ("id", "n", "group", "left")))
    rows = outside.select("shingle", "id", "n", "group", "left").join(other, "shingle").where("group != group_other")
    rows = rows.where(_can_be_alike(F.least("left", "left_other"), F.col("n"), F.col("n_other"), percent))
    return rows.select(F.least("id", "id_other").alias("a"), F.greatest("id", "id_other").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest id of its group) and kept (whether it is that).

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A text with fewer words than a shingle is one shingle; texts that are
    null or have no words are linked with nothing. Rows with equal ids count as one document. Rows
    without an id are kept, with a null component. Other columns aren't read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = written(docs.mapInArrow(_sign(shingle_words), _SIGNED), "signatures")
    same_set = ["set_1", "set_2"]
    classes = (
        signed.where("set_1 IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    classes = written(classes, "shingle-sets")

    in_band = classes.select("id", "n", F.explode("bands").alias("band"))
    crowded = in_band.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = written(in_band.join(crowded, "band"), "bucket-members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = docs.join(wanted, "doc_id").mapInArrow(_shingle_sets(shingle_words), "doc_id BIGINT, shingles ARRAY<BIGINT>")
    sets = written(sets, "full-sets")

    def pairs_of(rows: DataFrame) -> DataFrame:
        """Distinct pairs in different groups whose sizes allow the similarity."""
        near = (F.least("n", "n_other") * 100 >= F.greatest("n", "n_other") * percent) & (F.col("group") != F.col("group_other"))
        return rows.where(near).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()

    def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
        rows = rows.join(groups.withColumnRenamed("node", "id"), "id", "left")
        return rows.withColumn("group", F.coalesce("component", "id")).drop("component")

    other = [F.col("id").alias("other"), F.col("n").alias("n_other"), F.col("group").alias("group_other")]
    grouped, links = members.withColumn("group", F.col("id")), None
    for turn in range(HUB_ROUNDS):
        hub = F.min_by(F.struct("id", "n", "group"), F.xxhash64("id", F.lit(turn))).alias("hub")
        hubs = grouped.groupBy("band").agg(hub).select("band", "hub.*").select("band", *other)
        found = written(_confirmed(pairs_of(grouped.join(hubs, "band")), sets, percent), "confirmed-links")
        links = found if links is None else links.union(found)
        grouped = written(with_groups(members, connected_components(links)), "grouped-members")

    mixed = grouped.groupBy("band").agg((F.min("group") != F.max("group")).alias("mixed")).where("mixed")
    unsettled = grouped.join(mixed, "band", "left_semi").select("id", "group").distinct()
    rare = _rarest_shingles(sets.join(unsettled, sets["doc_id"] == unsettled["id"]), percent)
    for _ in range(SMALLEST_SET_ROUNDS):
        rare = written(with_smallest_other(rare, percent), "sets-with-partners")
        alike = _can_be_alike(F.least("left", "smallest.left"), F.col("n"), F.col("smallest.n"), percent)
        ids = [F.col("id"), F.col("smallest.id")]
        pairs = rare.where(alike).select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()
        found = written(_confirmed(pairs, sets, percent), "confirmed-links")
        if not found.isEmpty():
            links = links.union(found)
            rare = written(with_groups(rare.drop("group", "smallest"), connected_components(links)), "regrouped-sets")
    pairs = pairs_of_groups(with_smallest_other(rare, percent), percent)
    groups = connected_components(links.union(written(_confirmed(pairs, sets, percent), "confirmed-links")))

    groups = classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select(*same_set, F.coalesce("component", "id").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return signed.join(groups, same_set, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
