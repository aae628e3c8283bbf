"""Training from class folders, and serving saved models of any kind."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from topicflow.plans import application, inputs
from topicflow.sources.corpus import keyed_lines, read_class_folders

REPLAY = application.StreamSettings(trigger={"availableNow": True})


def _write(root, path, text):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_class_folders_keep_their_names_and_lines(spark, scratch):
    # Made-up files: odd folder names, copies, an empty line, and files to skip.
    _write(scratch, "a+b/one.txt", "same\nsame\n\n")
    _write(scratch, "c d%/one.txt", "same\r\n")
    _write(scratch, "a+b/.hidden", "no\n")
    _write(scratch, "other/one.txt", "no\n")
    lines = read_class_folders(spark, scratch, ["a+b", "c d%", "absent"])
    found = Counter(map(tuple, lines.select("class_name", "sentence").collect()))
    assert found == {("a+b", "same"): 2, ("a+b", ""): 1, ("c d%", "same\r"): 1}
    ids = [r["line_id"] for r in keyed_lines(lines).collect()]
    assert len(set(ids)) == 4
    assert sorted(ids) == sorted(r["line_id"] for r in keyed_lines(lines.repartition(3)).collect())


def test_training_sets_from_class_folders(spark, small_tables, scratch):
    names = inputs.classes(spark, small_tables).names
    for name in names:
        lines = inputs.labelled_corpus(spark, small_tables).where(F.col("class_name") == name)
        lines.select("sentence").write.text(f"{scratch}/{name}")
    sets = inputs.training_sets(spark, small_tables, corpus_folder=scratch)
    per_class = {r["class_name"]: r["count"] for r in sets.groupBy("class_name").count().collect()}
    assert set(per_class) == set(names) and len(set(per_class.values())) == 1
    assert sets.count() == inputs.training_sets(spark, small_tables).count()
    assert sets.groupBy("line_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_lines_of_text_files_are_counted_without_ids(spark, small_tables, scratch, monkeypatch):
    class_list = inputs.classes(spark, small_tables)
    first, second = class_list.names[:2]
    # Made-up lines: copies, an empty one, a hidden file and a folder that isn't listed.
    _write(scratch, f"{first}/one.txt", "same\nsame\n\n")
    _write(scratch, f"{first}/.hidden", "no\n")
    _write(scratch, f"{second}/one.txt", "same\n")
    _write(scratch, "unlisted/one.txt", "no\n")
    monkeypatch.delattr(inputs, "keyed_lines")
    found = inputs.lines_per_class(spark, small_tables, class_list, scratch).collect()
    assert {r["class_name"]: r["n"] for r in found} == dict.fromkeys(class_list.names, 0) | {first: 3, second: 1}
