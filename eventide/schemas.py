"""Declared schemas of the landed topics.

Every topic except the product catalogue starts with the record envelope:
``seq`` (arrival position), ``src_partition`` (log partition), ``src_offset``
(position in that partition) and ``record_ts`` (the record's timestamp).
Schemas are bound at the source; nothing is inferred.
"""

from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("seq", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
]


def _topic(*fields: T.StructField) -> T.StructType:
    return T.StructType(ENVELOPE + list(fields))


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


TOPICS: dict[str, T.StructType] = {
    "pulse_events": _topic(_s("patient_id"), _s("timestamp")),
    "body_temps": _topic(_s("patient_id"), _s("timestamp"),
                         T.StructField("temperature", T.DoubleType()), _s("unit")),
    "players": _topic(_s("record_key"), _s("value")),
    "products": T.StructType([T.StructField("line_no", T.LongType()), _s("line")]),
    "score_events": _topic(T.StructField("player_id", T.LongType()),
                           T.StructField("product_id", T.LongType()),
                           T.StructField("score", T.DoubleType())),
    "game_scores": _topic(_s("record_key"), _s("game_name"),
                          T.StructField("score", T.IntegerType())),
    "order_events": _topic(_s("record_key"), _s("order_id"), _s("customer_id"),
                           T.StructField("amount", T.DoubleType()), _s("status")),
    "payment_events": _topic(_s("record_key"), _s("payment_id"), _s("order_id"),
                             T.StructField("amount", T.DoubleType()), _s("status"),
                             _s("method")),
    "model_records": _topic(
        _s("record_key"), _s("name"),
        T.StructField("int_field", T.IntegerType()),
        T.StructField("double_field", T.DoubleType()),
        T.StructField("boolean_field", T.BooleanType()),
        _s("my_enum_field"),
        T.StructField("string_list", T.ArrayType(T.StringType())),
        T.StructField("string_integer_map", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("nested", T.StructType([
            T.StructField("nested_text", T.StringType()),
            T.StructField("nested_int", T.IntegerType()),
        ])),
    ),
    "tweets": _topic(T.StructField("record_key", T.BinaryType()), _s("value")),
    "user_names": _topic(_s("value")),
    "sentiment_records": _topic(T.StructField("value", T.BinaryType())),
}

# Payload fields of a decoded post, with their wire names (upper camel case).
TWEET_WIRE_FIELDS = [
    ("CreatedAt", "created_at", "bigint"),
    ("Id", "id", "bigint"),
    ("Lang", "lang", "string"),
    ("Retweet", "retweet", "boolean"),
    ("Text", "text", "string"),
]

# The seven required fields of an exported sentiment record, in schema order.
SENTIMENT_RECORD_FIELDS = [
    ("created_at", "long"),
    ("id", "long"),
    ("entity", "string"),
    ("text", "string"),
    ("sentiment_score", "double"),
    ("sentiment_magnitude", "double"),
    ("salience", "double"),
]
