"""Find benchmark questions in a corpus, also with other numbers and names.

Texts are brought to a template: numbers, names and units of measurement
become typed placeholders, all other words lose their case. A name of several
words is one placeholder, so another name in its place shifts nothing. Windows of
template words are hashed and joined with those of the benchmark. Where a run
of windows has placeholders, their values must correspond: one value of the question
always stands for one value in the document. A question with new numbers passes this
test; a text that only has numbers in the same places doesn't. Questions shorter than
a window are looked up as a whole and word for word, since a template of so few words
says little.

DataFrame functions only. The benchmark's windows are broadcast if there are
few enough; otherwise both sides are shuffled by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.shared_tables import written

#: Template words in a window. Windows start at every word, so no common run of so many is missed.
WINDOW = 6
#: Windows of the benchmark up to which a copy goes to every executor (about 100 MB).
BROADCAST_WINDOWS = 2_000_000

#: A window of more items than this is a common way to put a question.
COMMON = 20

_UNITS = (
    "mm|cm|km|m|mg|kg|g|ml|l|lb|lbs|oz|ft|in|mph|kmh|miles?|met(?:er|re)s?|inch(?:es)?|feet|foot|yards?|grams?|"
    "kilograms?|kilomet(?:er|re)s?|lit(?:er|re)s?|pounds?|ounces?|gallons?|seconds?|minutes?|hours?|days?|weeks?|"
    "months?|years?|dollars?|euros?|cents?|percent|degrees?"
)
#: Marks before a name, before a unit, within a number in place of its separators, and
#: between the words of a name.
_NAME, _UNIT, _POINT, _JOINT = "\u0001", "\u0002", "\u0003", "\u0004"


def _marked(text: Column) -> Column:
    """Lower-case text with marks. A name is a capitalised word within a
    sentence, with those that follow it; a unit follows a number."""
    names = F.regexp_replace(text, r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )", f" {_NAME}")
    names = F.regexp_replace(names, rf"[ '’-]{_NAME}?(?=\p{{Lu}})(?<={_NAME}[\p{{L}}\p{{M}}'’-]{{1,60}}[ '’-]{_NAME}?)", _JOINT)
    units = F.regexp_replace(names, rf"\d ?(?=(?i:{_UNITS})\b)", f"$0 {_UNIT}")
    return F.lower(F.regexp_replace(units, r"[.,](?=\d)(?<=\d.)", _POINT))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\s!-/:-@\[-`{-~]+"), "")


def _without_names(marked: Column) -> Column:
    """Marked text as if it had no capital letters."""
    return F.translate(marked, _JOINT + _NAME, " ")


def _plain(marked: Column) -> Column:
    """Marked text without marks of names and units."""
    return F.translate(marked, _JOINT + _NAME + _UNIT, " ")


def _template(text: Column) -> Column:
    """Marked text, or a word of it, with only the kind of each marked value."""
    numbers = F.regexp_replace(text, rf"\d[\d{_POINT}]*", "0")
    return F.regexp_replace(F.regexp_replace(numbers, rf"{_NAME}[\p{{L}}\p{{M}}{_JOINT}]+", _NAME), rf"{_UNIT}\p{{L}}+", _UNIT)


def _windows(rows: DataFrame, keys: list[str], length: int = WINDOW) -> DataFrame:
    """(keys, at, hash) of a window of ``length`` words at every word of ``template``."""
    starts = F.when(F.size("template") >= length, F.sequence(F.lit(0), F.size("template") - length))

    def window(i: Column) -> Column:
        words = [F.get("template", i + k) for k in range(length)]
        return F.struct(i.alias("at"), F.xxhash64(*words).alias("hash"))

    return rows.select(*keys, F.explode(F.transform(starts, window)).alias("window")).select(*keys, "window.*")


def _short_items_found(docs: DataFrame, short: DataFrame) -> DataFrame | None:
    """Where ``docs`` (doc_id, marked) hold items of ``short`` (item_id, template) word for word."""
    found = None
    for (length,) in short.select(F.size("template")).distinct().collect():
        wanted = _windows(short.where(F.size("template") == length), ["item_id"], length).drop("at")
        texts = docs.select("doc_id", _words(_plain(F.col("marked"))).alias("template"))
        hits = _windows(texts, ["doc_id"], length).join(wanted, "hash").select("doc_id", "item_id").distinct()
        hits = hits.select("doc_id", "item_id", F.lit(length).alias("item_words"), F.lit(length).alias("words_found"), F.lit(False).alias("reworded"))
        found = hits if found is None else found.union(hits)
    return found


def _without_common_openings(wanted: DataFrame, items: DataFrame, min_share: float) -> tuple[DataFrame, DataFrame]:
    """Split the benchmark's windows into those that can report their item and the rest.

    Where many items begin alike, every document with that opening would be
    compared with all of them. Such windows don't count by themselves if they cover
    less of the item than ``min_share``: a document that holds it has another of its windows too.
    """
    common = wanted.groupBy("hash").agg(F.count_distinct("item_id").alias("n")).where(F.col("n") > COMMON).select("hash")
    places = F.explode(F.sequence("item_at", F.col("item_at") + WINDOW - 1)).alias("place")
    covered = wanted.join(common, "hash").select("item_id", "form", places).groupBy("item_id", "form").agg(F.count_distinct("place").alias("covered"))
    partly = covered.join(items, ["item_id", "form"]).where(F.col("covered") < F.size("item") * min_share)
    aside = written(wanted.join(common, "hash", "left_semi").join(partly, ["item_id", "form"], "left_semi"), "common-openings")
    return written(wanted.join(aside, wanted.columns, "left_anti"), "benchmark-windows"), aside


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id,
    item_words, words_found, and reworded (whether values differ).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is
    found if a document holds ``min_share`` of its words in place, in runs that each share
    six words or more; an item of fewer words, counting a name as one, is found if a document
    holds all of it unchanged. A beginning that many items share reports none of them unless it is
    ``min_share`` of the item. Null and empty texts and rows without an id are never reported. Equal items are each
    reported; rows that repeat an id count as one.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", _marked(F.col("text")).alias("marked"))
    items = benchmark.where("item_id IS NOT NULL").select("item_id", _marked(F.col("text")).alias("marked"))
    # A document without capital letters has no names, so items count in that form too.
    items = items.union(items.select("item_id", _without_names(F.col("marked")))).distinct()
    items = items.select(
        "item_id", F.xxhash64("marked").alias("form"), _words(F.col("marked")).alias("item"), _words(_template(F.col("marked"))).alias("template")
    )
    items = written(items.where(F.size("item") > 0), "benchmark-templates")
    short = items.where(F.size("template") < WINDOW).select("item_id").distinct()
    short = benchmark.join(short, "item_id").select("item_id", _words(_plain(_marked(F.col("text")))).alias("template"))
    short = written(short.where(F.size("template") > 0).distinct(), "short-benchmark-items")
    wanted = written(_windows(items, ["item_id", "form"]).withColumnRenamed("at", "item_at"), "all-benchmark-windows")
    wanted, openings = _without_common_openings(wanted, items, min_share)
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    def scanned(docs: DataFrame) -> DataFrame:
        return _windows(docs.select("doc_id", _words(_template(F.col("marked"))).alias("template")), ["doc_id"])

    shift = (F.col("at") - F.col("item_at")).alias("shift")
    runs = scanned(docs).join(wanted, "hash").select("doc_id", "item_id", "form", shift).distinct()
    runs = written(runs, "template-matches")
    matched = docs.join(runs.select("doc_id").distinct(), "doc_id", "left_semi")
    if openings.take(1):  # they count for items that another window has found
        found = runs.select("doc_id", "item_id", "form").distinct()
        more = scanned(matched).join(found, "doc_id").join(openings, ["item_id", "form", "hash"])
        runs = written(runs.union(more.select("doc_id", "item_id", "form", shift)).distinct(), "all-template-matches")

    texts = matched.select("doc_id", _words(F.col("marked")).alias("words"))
    places = F.transform(
        F.sequence(F.lit(0), F.size("item") - 1),
        lambda i: F.struct(i.alias("at"), F.get("item", i).alias("asked"), F.get("words", i + F.col("shift")).alias("found")),
    )
    runs = runs.join(items, ["item_id", "form"]).join(texts, "doc_id").select("doc_id", "item_id", F.size("item").alias("item_words"), places.alias("places"))
    same = F.filter("places", lambda p: _template(p["asked"]) == _template(p["found"]))
    runs = runs.withColumn("places", same)
    values = F.filter("places", lambda p: p["asked"] < ":")  # digits and marks come before letters
    pairs = F.array_distinct(F.transform(values, lambda p: F.struct(p["asked"], p["found"])))
    runs = runs.withColumn("pairs", pairs).where(F.size(F.array_distinct("pairs.asked")) == F.size("pairs"))
    found = runs.groupBy("doc_id", "item_id").agg(
        F.max("item_words").alias("item_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("places.at")))).alias("words_found"),
        F.max(F.exists("pairs", lambda p: p["asked"] != p["found"])).alias("reworded"),
    )
    found = found.where(F.col("words_found") >= F.col("item_words") * min_share)
    whole = _short_items_found(docs, short)
    if whole is None:
        return found
    return found.union(whole.join(found, ["doc_id", "item_id"], "left_anti"))
