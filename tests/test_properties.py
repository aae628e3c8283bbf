"""Property tests on generated text and ids."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.functions import randomness
from topicflow.functions.text import tokenize_whitespace, tokenize_words

TEXT = st.text(alphabet=st.sampled_from(list("aBz_09 \t\n\r\x0b\x0c.,'#@éÉßİ🙂-")), max_size=40)
FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_word_tokens_match_a_plain_regex(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, sentence STRING")
    got = [r["tokens"] for r in tokenize_words(df).orderBy("id").collect()]
    assert got == [re.findall(r"[a-z0-9_]+", t.lower()) for t in texts]


def _java_split(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\r\x0b\x0c]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@FAST
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_whitespace_tokens_cut_at_every_whitespace(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, sentence STRING")
    got = [r["tokens"] for r in tokenize_whitespace(df).orderBy("id").collect()]
    assert got == [_java_split(t) for t in texts]


@FAST
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=50, unique=True))
def test_split_and_folds_depend_only_on_the_id(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "line_id BIGINT")
    one = {r[0]: (r[1], r[2]) for r in df.select("line_id", randomness.split_bucket("line_id"), randomness.fold_of("line_id", 5)).collect()}
    two = {r[0]: (r[1], r[2]) for r in df.repartition(3).select("line_id", randomness.split_bucket("line_id"), randomness.fold_of("line_id", 5)).collect()}
    assert one == two
    assert all(0 <= b < 100 and 0 <= f < 5 for b, f in one.values())
