"""Binary sentiment records read back, and the hourly index; corrupted records are made for the test."""

import datetime as dt
import random
import struct
from collections import defaultdict

import pytest

from compare import data_dir
from eventide.plans import sentiment
from eventide.schemas import SENTIMENT_RECORD_FIELDS
from eventide.sources.binary import decode_avro_record, encode_avro_record, schema_id_prefix
from eventide.sources.topics import load_records
from topics import landing

KINDS = [kind for _, kind in SENTIMENT_RECORD_FIELDS]
PREFIX = schema_id_prefix(1)


def test_every_reason_and_exact_values(spark):
    rnd = random.Random(2)
    good = [[rnd.randint(-2 ** 63, 2 ** 63 - 1), 2 ** 63 - 1, "", " Zoë ₿ " * rnd.randint(0, 99), -0.0, 1e-300, rnd.random()]
            for _ in range(50)]
    body = encode_avro_record(good[0], KINDS)
    long_text = encode_avro_record([1, 2, "x", "y" * 3_000_000, 0.5, 0.5, 0.5], KINDS)
    long_head = encode_avro_record([1, 2], ["long", "long"])
    cases = {
        None: [PREFIX + encode_avro_record(x, KINDS) for x in good] + [PREFIX + body + b"more", PREFIX + long_text],
        "null_value": [None],
        "no_prefix": [b"", b"\0\0\0\1", b"\1" + PREFIX[1:] + body, body[:4]],
        "unknown_schema": [schema_id_prefix(2) + body, b"\0\0\0\0\0"],
        "malformed": [PREFIX, PREFIX + body[:-1], PREFIX + b"\x80" * 10 + b"\1" + body, PREFIX + b"\x80",
                      PREFIX + long_head + b"\1" + body, PREFIX + long_head + b"\xfe" + b"\xff" * 8 + b"\1" + body,
                      PREFIX + long_head + b"\4\xc3\x28" + body],
    }
    rows = [(reason, value) for reason, values in cases.items() for value in values]
    base = landing(spark, {"sentiment_records": [{"value": value} for _, value in rows]})
    got = sentiment.sentiment_topic_ingest(spark, base).orderBy("seq").collect()
    assert [r["reason"] for r in got] == [reason for reason, _ in rows]
    assert [list(r)[3:] for r in got[:50]] == good
    assert got[50]["id"] == good[0][1] and len(got[51]["text"]) == 3_000_000
    assert all(r["status"] == ("rejected" if r["reason"] else "ok") for r in got)
    assert all(v is None for r in got if r["reason"] for v in list(r)[3:])
    table, dead = f"{base}/table", f"{base}/dead"
    sentiment.write_sentiment_table(spark, base, table, dead)
    assert spark.read.parquet(table).count() == 52 and spark.read.parquet(dead).count() == len(rows) - 52


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_topic_and_index_equal_plain_python(spark, scale):
    base, want, hours = data_dir(scale), {}, defaultdict(list)
    for row in load_records(spark, base, "sentiment_records", ["value"], by_key=True).collect():
        value = None if row["value"] is None else bytes(row["value"])
        want[row["seq"]] = None
        if value is not None and value[:5] == PREFIX:
            for end in range(len(value), max(len(value) - 40, 5), -1):  # bytes after a record are ignored
                try:
                    want[row["seq"]] = decode_avro_record(value[5:end], KINDS)
                    break
                except (ValueError, IndexError, struct.error):
                    continue
    got = {r["seq"]: r for r in sentiment.sentiment_topic_ingest(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all((list(got[k])[3:] == v) if v else got[k]["status"] == "rejected" for k, v in want.items())
    for created, post, entity, _, score, _, weight in filter(None, want.values()):
        hours[entity, created // 3_600_000].append((post, score, weight))
    share = lambda own: sum(s * w for _, s, w in own) / sum(w for *_, w in own) if sum(w for *_, w in own) else None
    index = sentiment.currency_sentiment_index(spark, base).collect()
    assert len(index) == len(hours) and sum(r["mentions"] for r in index) == sum(map(len, hours.values()))
    for row in index:
        hour = int(row["hour_start"].replace(tzinfo=row["hour_start"].tzinfo or dt.timezone.utc).timestamp()) // 3600
        own = hours[row["entity"], hour]
        before = [x for h in range(hour - 24, hour) for x in hours.get((row["entity"], h), [])]
        assert row["mentions"] == len(own) and row["posts"] == len({x[0] for x in own})
        for found, wanted in ((row["sentiment"], share(own)), (row["baseline"], share(before))):
            assert found == wanted or abs(found - wanted) < 1e-9
