"""The steps of the corpus pipeline on made-up documents, with nulls, copies and repeated ids."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.shared import shared_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, labels=(), items=()):
    base = shared_path(spark, "corpus")
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame(list(items), "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in texts], SCHEMA)


def _prose(made, n=120):
    return " ".join("".join(made.choice("abcdefghij") for _ in range(made.randrange(2, 9))) for _ in range(n))


def test_one_document_of_each_group_stays_even_with_repeated_ids(spark):
    made = random.Random(1)
    a, b, c = (_prose(made) for _ in range(3))
    docs = _docs(spark, [(1, a), (2, b), (2, a + " end"), (3, a), (4, c), (5, None), (6, ""), (None, b)])
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == sorted([(1, a), (2, b), (4, c), (5, ""), (6, "")])


def test_repeated_passages_and_test_passages_go(spark):
    made = random.Random(2)
    shared, own, item = _prose(made, 60), _prose(made, 60), _prose(made, 40)
    docs = _docs(spark, [(1, shared), (2, own + shared), (3, shared), (4, None), (5, "x " + item)])
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert cut[1] == shared and cut[2] == own and 3 not in cut and cut[5] == "x " + item
    base = _folder(spark, items=[("q1", item), ("q2", "x")])
    assert {r["doc_id"] for r in corpus_pipeline.keep_untested(spark, docs, base).collect()} == {1, 2, 3, 4}
    common = _docs(spark, [(6, "an x alone")])  # the item q2 is a single word
    assert corpus_pipeline.keep_untested(spark, common, base).count() == 1


def test_all_steps_pass_an_empty_table_on(spark):
    base, docs = _folder(spark), _docs(spark, [(1, "a")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
    assert docs.count() == 0 and "ids" in docs.columns


def test_tokens_decode_exactly(spark):
    docs = _docs(spark, [(1, "naïve 東京 text\n"), (2, None), (3, "word " * 100_000)])
    rows = corpus_pipeline.encode(spark, docs, "").where(F.col("exact")).collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3}
