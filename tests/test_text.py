from pyspark.sql import functions as F

from topicflow.functions.text import clean_text, remove_stopwords, tokenize_whitespace, tokenize_words

SAMPLE = " It's  #Big @a_b café 3.5 "


def _tokens(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, sentence STRING")
    return [r["tokens"] for r in fn(df).orderBy("id").collect()]


def test_word_tokens_are_ascii_word_runs(spark):
    assert _tokens(spark, tokenize_words, [SAMPLE, "", "   "]) == [
        ["it", "s", "big", "a_b", "caf", "3", "5"],
        [],
        [],
    ]


def test_whitespace_tokens_keep_empty_and_punctuation(spark):
    assert _tokens(spark, tokenize_whitespace, [SAMPLE, "", " \t "]) == [
        ["", "it's", "", "#big", "@a_b", "café", "3.5"],
        [""],
        [],
    ]


def test_stop_words_ignore_case_and_keep_order(spark):
    df = spark.createDataFrame([(["the", "the,", "it's", "x", "", "x"],)], "tokens ARRAY<STRING>")
    out = remove_stopwords(df, ["The", "IT'S", "the"], "tokens", "kept").first()["kept"]
    assert out == ["the,", "x", "", "x"]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(1, "The Quick, brown FOX's den!  "), (2, "")], "id INT, sentence STRING")
    once = clean_text(df, ["the", "s"])
    twice = clean_text(once.select("id", F.col("clean").alias("sentence")), ["the", "s"])
    first = {r["id"]: r["clean"] for r in once.collect()}
    assert first == {1: "quick brown fox den", 2: ""}
    assert {r["id"]: r["clean"] for r in twice.collect()} == first
