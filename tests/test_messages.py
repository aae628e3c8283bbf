import json

from topicflow.functions import messages

# Made-up topic records for the test, including broken ones.
VALUES = [
    '{"id":1,"sentence":"a","original":"A"}',
    '{"id":"x7","sentence":"b","original":{"k":1}}',
    '{"id":818000000000000001,"sentence":"e"}',
    '{"id":6,"sentence":""}',
    '{"id":3,"original":"C"}',
    "{bad",
    None,
    '{"sentence":null}',
    "[1,2]",
    '{"a":1} trailing',
    '  {"sentence": "caf\\u00e9", "lang": "fr"}  ',
]


def _decoded(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "kafka_offset BIGINT, value STRING")
    df = df.withColumn("kafka_partition", df.kafka_offset.cast("int") * 0)
    return messages.decode(df)


def test_decode_keeps_digits_and_nested_text(spark):
    rows = {r["kafka_offset"]: r for r in _decoded(spark).collect()}
    assert rows[0]["id"] == "1" and rows[0]["original"] == "A"
    assert rows[1]["id"] == "x7" and json.loads(rows[1]["original"]) == {"k": 1}
    assert rows[2]["id"] == "818000000000000001" and rows[2]["original"] is None
    assert rows[10]["sentence"] == "café" and rows[10]["corrupt"] is False
    assert [rows[i]["corrupt"] for i in (5, 8, 9)] == [True, True, True]
    assert rows[6]["corrupt"] is None


def test_rejects_and_scorable_partition_the_input(spark):
    decoded = _decoded(spark)
    kept = {r["kafka_offset"] for r in messages.filter_scorable(decoded).collect()}
    rejected = {r["kafka_offset"]: r["reason"] for r in messages.rejects(decoded).collect()}
    assert kept == {0, 1, 2, 3, 10}
    assert rejected == {4: "no_sentence", 5: "bad_json", 6: "null_value", 7: "no_sentence", 8: "bad_json", 9: "bad_json"}


def test_encoded_results_omit_nulls_in_order(spark):
    df = spark.createDataFrame(
        [(2.0, "7", "Grüße"), (1.0, None, None)], "prediction DOUBLE, id STRING, original STRING"
    )
    values = [r[0] for r in df.select(messages.encode_result()).collect()]
    assert values[0] == '{"prediction":2.0,"id":"7","original":"Grüße"}'
    assert values[1] == '{"prediction":1.0}'
    assert json.loads(values[0])["original"] == "Grüße"


def test_only_one_strict_json_object_is_a_message(spark):
    # Made-up broken records: each is something that lenient readers accept.
    bad = ["{'id':1,'sentence':'a'}", '{"sentence":"a"}{"sentence":"b"}', '{"sentence":"a"} }', '{"sentence":NaN}', '{"sentence":"a"},{"sentence":"b"}', "", "7", "null"]
    rows = messages.decode(spark.createDataFrame([(v,) for v in bad], "value STRING")).collect()
    assert [r["value"] for r in rows if r["corrupt"] is not True or r["sentence"] is not None] == []


def test_numbers_keep_their_digits(spark):
    values = ['{"id":1.50,"original":{"id":2}}', '{"id":1e5,"sentence":"1.5"}', '{"id":-7}']
    rows = messages.decode(spark.createDataFrame([(v,) for v in values], "value STRING")).collect()
    assert [r["id"] for r in rows] == ["1.50", "1e5", "-7"]
    assert rows[1]["sentence"] == "1.5"


def test_values_are_parsed_once(spark):
    plan = messages.filter_scorable(_decoded(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1  # the others only run for numbers that need it


def test_numbers_keep_their_digits_as_written(spark):
    # Made-up records with numbers that a JSON reader would rewrite.
    values = {
        '{"original":{"id":1.5, "id2": 2.50},"id":1.50}': "1.50",
        '{"id" : 1e999}': "1e999",
        '{"sentence":"\\"id\\": 7.0, \\\\","id":-0.10E+2, "x": [1.0]}': "-0.10E+2",
        '{"id":"1.50"}': "1.50",
        '{"id":"Infinity"}': "Infinity",
        '{"id":1234567890123456789}': "1234567890123456789",
    }
    rows = messages.decode(spark.createDataFrame([(v,) for v in values], "value STRING")).collect()
    assert {r["value"]: r["id"] for r in rows} == values
    assert json.loads(rows[0]["original"]) == {"id": 1.5, "id2": 2.5}
