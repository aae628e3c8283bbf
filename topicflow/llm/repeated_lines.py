"""Remove passages that repeat across a corpus, three lines at a time.

A line ends at a line break or at the end of a sentence, as web texts often
hold a paragraph per line. Every three consecutive lines are hashed; what has no
letter or digit, such as the gap between a full stop and a line break, is no line. A
window that occurs more than once in the corpus stays where it occurs first, in
the document with the smallest id; the lines that later occurrences cover go.
Since each removed line has an earlier twin, no line vanishes from the corpus.

DataFrame functions only. Occurrences are counted by hash aggregation, so a
passage that a third of all documents share costs no task more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.shared_tables import written

WINDOW = 3
LINE_END = "[.!?\n]"
#: What makes a piece of text between two ends a line.
CONTENT = r"[\p{L}\p{N}]"
#: The same lines with what ends them: joined again they are the text.
AFTER_LINE_END = f"(?<={LINE_END})"


def _passages(starts: Column) -> Column:
    """Runs of lines that windows at the sorted ``starts`` cover without a gap:
    their first and last place in the text, and how many lines they have."""

    def apart(a: Column, b: Column) -> Column:
        return F.coalesce(b["line"] - a["line"] > WINDOW, F.lit(True))

    begins = F.filter(starts, lambda at, i: apart(F.get(starts, i - 1), at))
    ends = F.filter(starts, lambda at, i: apart(at, F.get(starts, i + 1)))
    return F.zip_with(
        begins,
        ends,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last"), (b["line"] - a["line"] + WINDOW).alias("n_lines")),
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """``docs`` with a shorter ``text`` where lines repeat, and ``n_lines_removed``.

    Case and white space at the ends of a line don't matter. Passages, which are
    runs of repeated windows without a gap, of fewer than ``min_chars`` characters
    are left alone: a few very short lines repeat by chance. Texts with fewer than three lines, null and empty texts,
    and rows without an id stay as they are. Rows that repeat an id are taken
    for copies of one row and cleaned alike. All other columns are kept.
    """

    def coded(line: Column, place: Column) -> Column:
        code = F.when(line.rlike(CONTENT), F.xxhash64(F.lower(F.trim(line))))
        return F.struct(code.alias("code"), place.alias("place"))

    lines = F.filter(F.transform(F.split("text", LINE_END), coded), lambda line: line["code"].isNotNull())
    hashed = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", lines.alias("lines"))

    def window(i: Column) -> Column:
        three = [F.get("lines", i + k) for k in range(WINDOW)]
        codes = [line["code"] for line in three]
        at = F.struct(i.alias("line"), three[0]["place"].alias("first"), three[-1]["place"].alias("last"))
        return F.struct(F.xxhash64(*codes).alias("hash"), F.hash(*codes).alias("check"), at.alias("at"))

    starts = F.when(F.size("lines") >= WINDOW, F.sequence(F.lit(0), F.size("lines") - WINDOW))
    windows = hashed.select("doc_id", F.explode(F.transform(starts, window)).alias("window"))
    windows = windows.select("doc_id", "window.*")

    key = ["hash", "check"]
    repeated = windows.groupBy(*key).agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
    repeated = written(repeated.where("n > 1").drop("n"), "repeated-windows")
    found = written(windows.join(repeated, key), "window-places")
    in_first = found.where("doc_id = first_doc").groupBy(*key, "doc_id").agg(F.min("at").alias("first_at"))
    later = found.where("doc_id > first_doc").select("doc_id", "at").union(
        found.join(in_first, [*key, "doc_id"]).where("at > first_at").select("doc_id", "at")
    )
    covered = later.groupBy("doc_id").agg(F.collect_set("at").alias("starts"))
    # One-element arrays are unfolded to keep the optimizer from sorting, and below from splitting a text, once more for each line.
    covered = covered.select("doc_id", F.explode(F.array(F.array_sort("starts"))).alias("starts"))
    covered = covered.select(F.col("doc_id").alias("covered_doc"), F.explode(F.array(_passages(F.col("starts")))).alias("passages"))

    # Numbered columns, as those of ``docs`` may have any names.
    given = {name: f"given_{i}" for i, name in enumerate(docs.columns)}
    rows = docs.select(*(F.col(name).alias(number) for name, number in given.items()))
    rows = rows.join(covered, F.col(given["doc_id"]) == F.col("covered_doc"), "left")
    lines = F.when(F.col("passages").isNotNull(), F.split(given["text"], AFTER_LINE_END))
    rows = rows.select(*given.values(), "passages", F.explode(F.array(lines)).alias("lines"))

    def long_enough(passage: Column) -> Column:
        text = F.array_join(F.slice("lines", passage["first"] + 1, passage["last"] - passage["first"] + 1), "")
        return F.length(F.regexp_replace(text, LINE_END, "")) >= min_chars

    rows = rows.select(*given.values(), "lines", F.explode(F.array(F.filter("passages", long_enough))).alias("passages"))
    places = F.flatten(F.transform("passages", lambda p: F.sequence(p["first"], p["last"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), places)
    rows = rows.select(*given.values(), "lines", "passages", F.explode(F.array(kept)).alias("kept"))
    joined = F.rtrim(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), ""))
    removed = F.coalesce(F.aggregate("passages", F.lit(0), lambda n, p: n + p["n_lines"]), F.lit(0))
    text = F.when(removed == 0, F.col(given["text"])).otherwise(joined)
    rows = rows.select(*given.values(), F.inline(F.array(F.struct(text.alias("cleaned"), removed.alias("removed")))))
    given["text"] = "cleaned"
    others = [F.col(number).alias(name) for name, number in given.items() if name != "n_lines_removed"]
    return rows.select(*others, F.col("removed").alias("n_lines_removed"))
