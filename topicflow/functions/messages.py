"""JSON codec for topic messages: decode, classify as scorable or rejected, encode.

Messages are JSON objects ``{"id": ..., "sentence": ..., "original": ...}``.
The schema is declared (never inferred per batch) and every field is text by
default: a numeric id keeps all its digits and a nested ``original`` becomes
its JSON text. Decisions are per record, so one bad record never blocks the
others in its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reasons a record cannot be scored, checked in this order.
REASON_NULL_VALUE = "null_value"
REASON_BAD_JSON = "bad_json"
REASON_NO_SENTENCE = "no_sentence"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("original", T.StringType()),
    ]
)


#: What the JSON reader would accept beyond the standard.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: A JSON string, or else a number. Control characters never stand in valid JSON
#: text, so they can mark numbers until these are put in quotes.
_STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
_MARK = "\u0001"


def _as_written(field: Column, name: str, value: Column) -> Column:
    """A field's text; for a number with a fraction or exponent, which the
    reader rewrites, the digits as they stand in ``value``."""
    marked = F.regexp_replace(value, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    quoted = F.translate(F.replace(marked, F.lit(_MARK * 2), F.lit("")), _MARK, '"')
    written = F.from_json(quoted, T.StructType([T.StructField(name, T.StringType())]), _STRICT)[name]
    return F.when(field.rlike(r'^"?-?([0-9.]+(E-?[0-9]+)?|Infinity)"?$') & field.rlike("[.EI]"), written).otherwise(field)


def decode(df: DataFrame, value_col: str = "value", schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Add the message fields and a ``corrupt`` flag to each record.

    ``corrupt`` is true when a non-null value is not exactly one JSON object;
    its fields are then null. A null value gives ``corrupt = null`` so that
    callers can tell tombstones apart.
    """
    value = F.col(value_col)
    # As the only element of an array, a value can't have anything before or after it.
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), _STRICT)
    # The explode keeps the optimizer from parsing once more for each use of a field.
    out = df.select(*df.columns, F.explode(F.array(parsed)).alias("_parsed"))
    message = F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)))
    fields = [_as_written(message[f.name], f.name, value).alias(f.name) if f.dataType == T.StringType() else message[f.name].alias(f.name) for f in schema.fields]
    return out.select(*df.columns, *fields, F.when(value.isNotNull(), message.isNull()).alias("corrupt"))


def reject_reason(value_col: str = "value", sentence_col: str = "sentence") -> Column:
    """Why a decoded record cannot be scored, or null when it can."""
    return (
        F.when(F.col(value_col).isNull(), F.lit(REASON_NULL_VALUE))
        .when(F.col("corrupt"), F.lit(REASON_BAD_JSON))
        .when(F.col(sentence_col).isNull(), F.lit(REASON_NO_SENTENCE))
    )


def filter_scorable(decoded: DataFrame, sentence_col: str = "sentence") -> DataFrame:
    """Records that carry a sentence (an empty one counts)."""
    return decoded.where((F.col("corrupt") == F.lit(False)) & F.col(sentence_col).isNotNull())


def rejects(decoded: DataFrame, value_col: str = "value", sentence_col: str = "sentence") -> DataFrame:
    """Records that cannot be scored, with the reason."""
    return decoded.withColumn("reason", reject_reason(value_col, sentence_col)).where(
        F.col("reason").isNotNull()
    )


def encode_result(prediction: str = "prediction", id_col: str = "id", original: str = "original") -> Column:
    """Result JSON with fields prediction, id, original in that order.

    Null fields are omitted (``to_json`` drops nulls by default).
    """
    return F.to_json(
        F.struct(
            F.col(prediction).cast("double").alias("prediction"),
            F.col(id_col).cast("string").alias("id"),
            F.col(original).cast("string").alias("original"),
        )
    )


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("prediction", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("original", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def encode_reject(reason: Column | str = "reason") -> Column:
    """Quarantine JSON: where the record came from, its value and the reason."""
    reason_col = F.col(reason) if isinstance(reason, str) else reason
    return F.to_json(
        F.struct(
            F.col("kafka_partition").cast("int").alias("kafka_partition"),
            F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
            F.col("value").alias("value"),
            reason_col.alias("reason"),
        ),
        {"ignoreNullFields": "false"},
    )
