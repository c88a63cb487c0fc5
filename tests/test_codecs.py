"""Binary keys, Avro records and JSON helpers."""

import random

from pyspark.sql import functions as F

from eventide.sources.binary import decode_avro_record, encode_avro_record, key_bytes_to_long, long_to_key_bytes
from eventide.functions.text import has_non_whitespace, starts_with_letter_line
from eventide.functions.time import parse_iso_instant


def test_long_key_bytes_round_trip(spark):
    values = [0, 1, -1, 255, 2 ** 63 - 1, -(2 ** 63), None, 1234567890123]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    kb = long_to_key_bytes(F.col("v"))
    rows = df.select("v", kb.alias("b"), key_bytes_to_long(kb).alias("back")).collect()
    for r in rows:
        assert r["back"] == r["v"]
        if r["v"] is not None:
            assert bytes(r["b"]) == r["v"].to_bytes(8, "big", signed=True)


def test_avro_encoding_round_trip():
    rnd = random.Random(1)
    kinds = ["long", "long", "string", "string", "double", "double", "double"]
    for _ in range(200):
        values = [rnd.randint(-2 ** 63, 2 ** 63 - 1), rnd.randint(-5, 5), "bitcoin", "Zoë ₿ " * rnd.randint(0, 30),
                  rnd.random(), -rnd.random() * 1e300, 0.0]
        assert decode_avro_record(encode_avro_record(values, kinds), kinds) == values
    # Known encodings: zig-zag varints.
    assert encode_avro_record([0, -1, 1, 64], ["long"] * 4) == bytes([0, 1, 2, 0x80, 0x01])


def test_text_predicates(spark):
    names = ["Ab", "a", "A\nb", "A\rb", "A b", " A", "Ab ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(starts_with_letter_line(F.col("n"), "[A-Z]")).collect()]
    assert got == [True, False, False, False, False, False, True, None]
    blanks = ["", " ", "\t\n", "　", "x", None, " "]
    df = spark.createDataFrame([(n,) for n in blanks], "n string")
    got = [r[0] for r in df.select(has_non_whitespace(F.col("n"))).collect()]
    assert got == [False, False, False, False, True, False, True]


def test_iso_instants(spark):
    texts = ["2026-03-02T05:27:15.269Z", "2026-03-02T05:27:15Z", "2026-13-02T05:27:15Z", "NaN", "",
             "2026-03-02 05:27:15", "2026-03-02T05:27:15.123456789Z", "2026-03-02T05:27:15+01:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_iso_instant(F.col("t")), "HH:mm:ss.SSS")).collect()]
    assert got == ["05:27:15.269", "05:27:15.000", None, None, None, None, "05:27:15.123", None, None]
