"""Fingerprints of documents that tell how much of one text lies in another.

Every run of five words is hashed to 32 bits, and the fingerprint keeps each
hash below a fixed share of that range. Which hashes stay doesn't depend on the
text around them, so a short text's fingerprint is contained in that of a
long text that quotes it, and fingerprints of parts merge into that of the
whole. Their size grows with the text: about one number for eight words.

DataFrame functions only; every text is handled in its own row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Hashes below this are kept: one in eight of the 32-bit range.
THRESHOLD = 2**32 // 8

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _reduced(hashes: Column) -> Column:
    """Distinct hashes below the threshold in rising order, or the smallest one if all lie above."""
    kept = F.filter(hashes, lambda h: h < THRESHOLD)
    return F.when(F.size(kept) > 0, F.sort_array(F.array_distinct(kept))).otherwise(F.slice(F.sort_array(hashes), 1, 1))


def _hashes(words: Column) -> Column:
    """The hash of each run of five words; shorter texts are one run."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)

    def hashed(start: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*(F.get(words, start + k) for k in range(SHINGLE_WORDS))), 32)

    whole = F.when(F.size(words) > 0, F.array(F.shiftrightunsigned(F.xxhash64(words), 32)))
    return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(starts, hashed)).otherwise(F.coalesce(whole, F.array().cast("array<bigint>")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``, an array of hashes in rising order.

    Case and white space don't matter. Null texts and texts without words have
    an empty fingerprint; any other has at least one hash, so that short texts
    can be compared too.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _WHITE_SPACE), "")
    # Transforming a one-element array names an intermediate result, which is then computed once.
    return F.transform(F.array(F.transform(F.array(words), _hashes)[0]), _reduced)[0]


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, up to the few runs of words across their border."""
    return F.transform(F.array(F.array_union(a, b)), _reduced)[0]


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's word runs that the second one holds
    too, however long that is; 0 if the first has no words."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a)).otherwise(0.0)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all word runs of two texts that both hold; 1 if neither has words."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) > 0, common / (F.size(a) + F.size(b) - common)).otherwise(1.0)


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
