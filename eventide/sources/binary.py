"""Binary encodings used on the log: 8-byte long keys and Avro records.

Long keys are big-endian two's complement, which Spark can produce and read
with ``hex``/``unhex``/``conv`` alone. Avro needs zig-zag varints and
little-endian doubles, which Spark SQL cannot express without the Avro
package; when that package is absent the encoder runs as an Arrow-batched
pandas UDF -- a small per-row helper on Spark-partitioned data. The reader
walks all records of an Arrow batch at once, field by field.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Confluent-style framing: a zero magic byte, then a 4-byte big-endian schema id.
MAGIC_BYTE = 0


def long_to_key_bytes(col: Column) -> Column:
    """64-bit integer as 8 bytes, big-endian two's complement (null stays null)."""
    return F.unhex(F.lpad(F.hex(col.cast("long")), 16, "0"))


def key_bytes_to_long(col: Column) -> Column:
    """Inverse of :func:`long_to_key_bytes`."""
    return F.conv(F.hex(col), 16, -10).cast("long")


def _zigzag_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def encode_avro_record(values: list, kinds: list[str]) -> bytes:
    """Avro binary encoding of one record with required long/string/double fields."""
    out = bytearray()
    for value, kind in zip(values, kinds):
        if kind == "long":
            out += _zigzag_varint(int(value))
        elif kind == "double":
            out += struct.pack("<d", float(value))
        elif kind == "string":
            raw = str(value).encode("utf-8")
            out += _zigzag_varint(len(raw)) + raw
        else:
            raise ValueError(f"unsupported Avro field type {kind}")
    return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            break
        shift += 7
    return (result >> 1) ^ -(result & 1), pos


def decode_avro_record(buf: bytes, kinds: list[str]) -> list:
    """Inverse of :func:`encode_avro_record` (used to verify round trips)."""
    pos, values = 0, []
    for kind in kinds:
        if kind == "long":
            v, pos = _read_varint(buf, pos)
        elif kind == "double":
            v = struct.unpack_from("<d", buf, pos)[0]
            pos += 8
        else:
            n, pos = _read_varint(buf, pos)
            v = buf[pos:pos + n].decode("utf-8")
            pos += n
        values.append(v)
    if pos != len(buf):
        raise ValueError("trailing bytes after record")
    return values


def schema_id_prefix(schema_id: int) -> bytes:
    return bytes([MAGIC_BYTE]) + struct.pack(">I", schema_id)


def avro_payload(fields: list[tuple[str, str]], schema_id: int) -> Column:
    """Column of framed Avro payloads for the named required fields."""
    names = [n for n, _ in fields]
    kinds = [k for _, k in fields]
    prefix = schema_id_prefix(schema_id)

    @F.pandas_udf("binary")
    def encode(*cols: pd.Series) -> pd.Series:
        rows = zip(*[c.tolist() for c in cols])
        return pd.Series([prefix + encode_avro_record(list(r), kinds) for r in rows],
                         dtype=object)

    return encode(*[F.col(n) for n in names])


class AvroBatch:
    """Reads a field of every record of a binary column in one step.

    ``at`` is how far each record has been read and ``whole`` says whether its bytes
    sufficed so far; what is read of other records has no meaning.
    """

    def __init__(self, column: pa.Array):
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        self.data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.at, self.end = ends[:-1].copy(), ends[1:]
        self.whole = ~column.is_null().to_numpy(zero_copy_only=False)

    def longs(self) -> np.ndarray:
        """Zig-zag varints of at most ten bytes."""
        raw, open_ = np.zeros(len(self.at), np.uint64), self.whole.copy()
        for step in range(10):
            self.whole &= ~open_ | (self.at < self.end)
            now = np.flatnonzero(open_ & self.whole)
            if not len(now):
                break
            byte = self.data[self.at[now]]
            raw[now] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * step)
            self.at[now] += 1
            open_[now] = byte >= 0x80
        self.whole &= ~open_
        return (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64)

    def doubles(self) -> np.ndarray:
        self.whole &= self.end - self.at >= 8
        out, now = np.zeros(len(self.at)), np.flatnonzero(self.whole)
        out[now] = self.data[self.at[now, None] + np.arange(8)].view("<f8").ravel()
        self.at[now] += 8
        return out

    def texts(self) -> pa.Array:
        """The bytes of strings, each after its length."""
        size = self.longs()
        self.whole &= (size >= 0) & (size <= self.end - self.at)
        size = np.where(self.whole, size, 0)
        ends = np.concatenate([[0], np.cumsum(size)])
        places = np.arange(ends[-1]) + np.repeat(self.at - ends[:-1], size)
        self.at += size
        return pa.Array.from_buffers(pa.binary(), len(size), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(self.data[places])])


def read_avro_payload(payload: Column, fields: list[tuple[str, str]], schema_id: int) -> Column:
    """Framed Avro records back as a struct of ``reason`` and the named required fields.

    ``reason`` is null for a good record, else the first that applies of ``null_value``,
    ``no_prefix``, ``unknown_schema`` and ``malformed``, and all fields are null. Bytes
    after the record are ignored.
    """
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.binary()}
    spark_kinds = {"long": "bigint", "double": "double", "string": "binary"}

    @F.arrow_udf(f"struct<{', '.join(f'{name}: {spark_kinds[kind]}' for name, kind in fields)}, whole: boolean>")
    def read(column: pa.Array) -> pa.Array:
        batch = AvroBatch(column)
        readers = {"long": batch.longs, "double": batch.doubles, "string": batch.texts}
        values = [pa.array(readers[kind](), kinds[kind]) for _, kind in fields]
        return pa.StructArray.from_arrays([*values, pa.array(batch.whole)], [*(n for n, _ in fields), "whole"])

    prefix = schema_id_prefix(schema_id)
    framed = F.substring(payload, 1, 1) == F.lit(prefix[:1])
    reason = (F.when(payload.isNull(), "null_value")
              .when((F.octet_length(payload) < len(prefix)) | ~framed, "no_prefix")
              .when(F.substring(payload, 1, len(prefix)) != F.lit(prefix), "unknown_schema"))
    record = read(F.when(reason.isNull(), F.substring(payload, len(prefix) + 1, 2**31 - 1)))
    texts = [F.is_valid_utf8(record[name].cast("string")) for name, kind in fields if kind == "string"]
    good = record["whole"]
    for text in texts:
        good = good & text
    reason = F.coalesce(reason, F.when(~F.coalesce(good, F.lit(False)), "malformed"))
    return F.struct(reason.alias("reason"), *[
        F.when(reason.isNull(), record[name].cast("string") if kind == "string" else record[name]).alias(name)
        for name, kind in fields])
