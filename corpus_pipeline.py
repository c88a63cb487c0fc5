"""Turns raw documents into token ids: good, distinct and free of test passages.

``STAGES`` lists the steps in order. Each takes the documents that the one before kept, and all
but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, ngram_join, pattern_search, quality, repeated_passages
from eventide.llm.shared import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, fitted to the labelled ones, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    known = docs.select("doc_id", quality.document_statistics(F.col("text")).alias("statistics"))
    classes = quality.fit(known.join(labels, "doc_id"))
    scored = quality.score(quality.document_statistics(F.col("text")), classes)
    return docs.withColumn("score", scored).where(F.col("score") >= quality.THRESHOLD).drop("score")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by shared five-word sequences."""
    # Different texts may share a doc_id, so each is named by its id and a digest, in order of ids.
    name = F.concat(F.unhex(F.lpad(F.hex(F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long")), 16, "0")),
                    F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 8))
    linked = ngram_join.link_documents(docs.select(name.alias("doc_id"), "text"), size=5, percent=80)
    first = linked.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, name == F.col("first"), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier; documents of which nothing is left go."""
    cut = repeated_passages.remove_repeats(docs)
    changed = F.size("removed") > 0
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    return (cut.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
            .where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words in a row of a benchmark item.

    An item of fewer words removes nothing, since ordinary text may well have it.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    tested = F.exists("hits", lambda run: run["last"] - run["first"] + 1 >= pattern_search.WINDOW_WORDS)
    return pattern_search.find_passages(docs, items).where(~tested).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (byte_bpe.with_tokens(docs, ranks)
            .withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"))
            .withColumn("n_tokens", F.floor(F.octet_length("ids") / 4)).drop("text", "decoded"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_untested),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
