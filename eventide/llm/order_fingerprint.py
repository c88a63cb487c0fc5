"""Fingerprints that notice edits: order MinHash over pairs of words.

Every pair of neighbouring words gets the number of its occurrence in the text, so that
repetitions count. The numbered pairs are dealt into bins by hash. Each bin keeps its two
smallest, in the order in which they stand in the text, and hashes them together. Two texts
are as alike as the share of bins that agree, which falls with moved words as well as with
changed ones.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shared import shuffle_partitions

#: Bits of the number of bins, and of a word's place in its text.
BIN_BITS, PLACE_BITS = 6, 31
#: Documents that a range of ids has on average, and the most ranges, beyond which they grow.
RANGE_ROWS, MOST_RANGES = 1000, 10_000

_PLACES = (1 << PLACE_BITS) - 1


def _packed(hashed: Column, place: Column) -> Column:
    """A 32-bit hash above a place, so that sorting goes by hash and then by place."""
    return F.shiftleft(hashed.bitwiseAND(0xFFFFFFFF), PLACE_BITS).bitwiseOR(place)


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS + 32 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: an array of 32-bit values, the bin on top.

    Texts without words, null and empty ones too, have an empty array. Equal texts have equal
    fingerprints. A column called ``name`` is replaced.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\t-\r ]+", " ")), " ")
    pairs = F.transform(F.col("__words"), lambda word, i: _packed(
        F.xxhash64(word, F.get(F.col("__words"), i + 1)), i.cast("long")))
    sorted_ = F.col("__sorted")
    first = F.filter(F.transform(sorted_, lambda x, i: F.when(
        (i == 0) | (_hash(x) != _hash(F.get(sorted_, i - 1))), i)), lambda i: i.isNotNull())
    firsts = F.col("__first")
    numbered = F.flatten(F.transform(firsts, lambda start, j: F.transform(
        F.slice(sorted_, start + 1, F.coalesce(F.get(firsts, j + 1), F.size(sorted_)) - start),
        lambda x, n: _packed(F.xxhash64(_hash(x), n), x.bitwiseAND(_PLACES)))))
    low = F.filter(F.col("__numbered"), lambda x, i: (i < 2) | (
        _bin(x) != _bin(F.get(F.col("__numbered"), i - 2))))
    least = F.col("__low")

    def pair(x: Column, i: Column) -> Column:
        other = F.get(least, i + 1)
        other = F.when(_bin(other) == _bin(x), other)
        ahead = other.isNull() | (x.bitwiseAND(_PLACES) < other.bitwiseAND(_PLACES))
        both = F.when(ahead, F.xxhash64(_hash(x), _hash(other))).otherwise(
            F.xxhash64(_hash(other), _hash(x)))
        begins = (i == 0) | (_bin(x) != _bin(F.get(least, i - 1)))
        own = F.shiftleft(_bin(x), 32 - BIN_BITS).bitwiseOR(
            both.bitwiseAND((1 << 32 - BIN_BITS) - 1))
        return F.when(begins, own)

    steps = {"__words": F.filter(words, lambda w: w != ""), "__sorted": F.sort_array(pairs),
             "__first": first, "__numbered": F.sort_array(numbered), "__low": low,
             name: F.filter(F.transform(least, pair), lambda x: x.isNotNull())}
    for column, value in steps.items():
        df = df.withColumn(column, value)
    return df.drop(*[column for column in steps if column != name])


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins filled in either fingerprint that agree; 1 for two empty ones."""
    shift = 32 - BIN_BITS
    bins = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, shift)),
                                F.transform(b, lambda x: F.shiftright(x, shift))))
    same = F.size(F.array_intersect(a, b))
    return F.when(bins == 0, F.lit(1.0)).otherwise(same / bins)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def id_range(docs: DataFrame) -> Column:
    """Number of the range that a doc_id is in, growing with it; -1 for null.

    Ranges have about equally many documents, however unevenly the ids lie: they are cut at
    quantiles of the ids, of which there are at most ``MOST_RANGES``.
    """
    shares = F.expr(f"array({', '.join(f'{i / MOST_RANGES}D' for i in range(1, MOST_RANGES))})")
    rows, cuts = docs.agg(F.count("doc_id"), F.percentile_approx("doc_id", shares, 10 * MOST_RANGES)).first()
    step = max(1, MOST_RANGES * RANGE_ROWS // max(rows, 1))
    cuts = sorted(set((cuts or [])[step - 1::step]))
    # Found in two steps: the block of 100 cuts, then the place in it.
    blocks = F.from_json(F.lit(json.dumps([cuts[i:i + 100] for i in range(0, len(cuts), 100)])), "array<array<bigint>>")
    reached = lambda bounds: F.size(F.filter(bounds, lambda cut: cut <= F.col("doc_id")))
    block = reached(F.transform(blocks, lambda own: own[0]))
    place = F.when(block > 0, reached(F.get(blocks, block - 1))).otherwise(0)
    return F.when(F.col("doc_id").isNull(), -1).otherwise(block * 101 + place)


def with_next(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add ``next_text`` and the next fingerprint to each document, by descending doc_id.

    The last document is followed by the first. Rows without an id come last; equal ids are
    ordered by text. Documents move once, by ranges of ids; each range's last document gets
    its successor from a small table of the first documents of the ranges.
    """
    ranged = docs.withColumn("__range", id_range(docs))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").asc_nulls_first()]
    around = Window.orderBy("__range")
    above = F.coalesce(F.lead("__range").over(around), F.min("__range").over(
        around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    ranges = ranged.select("__range").distinct().select("__range", above.alias("above"))
    first = F.min(F.struct((-F.col("doc_id")).alias("place"), F.coalesce("text", F.lit("")).alias("text")))
    heads = (ranged.groupBy("__range").agg(first.alias("first")).join(ranges, "__range")
             .select(F.col("above").alias("__range"), F.col("first.text").alias("head_text")))
    heads = with_fingerprint(heads, "head_text", "head_print")
    own = with_fingerprint(ranged.repartition(shuffle_partitions(docs.sparkSession), "__range"),
                           "text", name)
    within = Window.partitionBy("__range").orderBy(*order)
    own = (own.withColumn("next_text", F.lead(F.coalesce("text", F.lit(""))).over(within))
           .withColumn("next_print", F.lead(name).over(within)))
    return (own.join(heads, "__range", "left")
            .withColumn("next_text", F.coalesce("next_text", "head_text"))
            .withColumn("next_print", F.coalesce("next_print", "head_print"))
            .drop("head_text", "head_print", "__range"))


def edit_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Compare each document with a version whose last third comes from the next document,
    and with that next document itself."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    both = with_next(docs).withColumn("text", F.coalesce("text", F.lit("")))
    n_chars = F.char_length("text").cast("long")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n_chars - third).cast("int")),
                      F.substring("next_text", F.lit(1), third))
    both = with_fingerprint(both.withColumn("edited", edited), "edited", "edited_print")
    return both.select(
        "doc_id", n_chars.alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"))
