"""Canonical Huffman codes of limited length for token ids, as numpy tables.

Codes are at most 16 bits long, so one table of 65,536 entries decodes any of
them. A payload carries the bit offset of every ``LANE``-th id; decoding runs
all of these lanes side by side, one id of each lane per step.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
LANE = 64


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each id under the limit (package-merge); ids that
    don't occur get length 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, row = [], weights
    for _ in range(max_bits):
        levels.append(row)
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        # Leaves come before packages of equal weight, as in the walk below.
        row = np.concatenate([weights, pairs])
        row = row[np.argsort(row, kind="stable")]
    take = 2 * len(used) - 2
    for level in range(max_bits - 1, -1, -1):
        if level == 0:
            leaves = take
        else:
            below = levels[level - 1]
            pairs = below[: len(below) // 2 * 2].reshape(-1, 2).sum(axis=1)
            is_leaf = np.argsort(np.concatenate([weights, pairs]), kind="stable") < len(weights)
            leaves = int(is_leaf[:take].sum())
        lengths[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from the lengths alone, in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        steps = np.uint64(1) << (MAX_BITS - lengths[order].astype(np.uint64))
        left = np.concatenate([[np.uint64(0)], np.cumsum(steps)[:-1]])
        codes[order] = left >> (MAX_BITS - lengths[order].astype(np.uint64))
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of all ids, and the bit offset of every LANE-th id."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    words = int(ends[-1]) // 32 + 2 if len(ids) else 0
    room = codes[ids].astype(np.uint64) << (64 - (starts & 31) - bits).astype(np.uint64)
    at = starts >> 5
    # Codes fill separate bits of a word, so their sums stay below 2**32: exact as doubles.
    packed = np.bincount(at, room >> np.uint64(32), words) + np.bincount(at + 1, room & np.uint64(0xFFFFFFFF), words)
    return packed.astype(">u4").tobytes(), starts[::LANE]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit prefix, the id whose code it starts with and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    ids, bits = np.zeros(1 << MAX_BITS, np.int32), np.zeros(1 << MAX_BITS, np.int64)
    ids[: spans.sum()] = np.repeat(order, spans)
    bits[: spans.sum()] = np.repeat(lengths[order], spans)
    return ids, bits


def decode(payload: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a payload made by :func:`encode`."""
    ids, bits = table
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    out = np.empty((LANE, len(offsets)), np.int32)
    at = offsets.astype(np.int64)
    if len(words):
        pairs = np.append(words[:-1] << np.uint64(32) | words[1:], words[-1:] << np.uint64(32))
        last = len(pairs) - 1
        for step in range(LANE):
            word = np.minimum(at >> 5, last)
            prefix = (pairs[word] >> (48 - (at & 31)).astype(np.uint64)) & np.uint64(0xFFFF)
            out[step] = ids[prefix]
            at = at + bits[prefix]
    return out.T.reshape(-1)[:n]
