"""Token ids against the libraries that define them, and exact round trips."""

import os
import random
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import byte_bpe, token_files
from eventide.llm.shared import shared_path

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    made = random.Random(1)
    parts = ["a", "B", " ", "the", "\n", "\t", "'s", "1", "!", "é", ".", "É", "́", "H", "«", "日", " "]
    return [None, "", " ", "x" * 700, "ab" * 300, "\x1c a \x85b", "ΣΑΣ, İ H̱", "a  b ", "the cat " * 9000] + [
        "".join(made.choice(parts) for _ in range(made.randrange(1, 150))) for _ in range(400)]


def test_byte_bpe_equals_library_and_decodes(spark):
    texts = odd_texts()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.parse_ranks(byte_bpe.read_ranks(RANKS)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_bpe.with_tokens(df.withColumn("IDs", F.lit(1)), RANKS).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_files_hold_the_librarys_ids_in_order(spark):
    texts = odd_texts()
    rows = [(3 * i, text, "x") for i, text in enumerate(texts)]
    df = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "doc_id long, text string, ids string")
    folder = shared_path(spark, "tokens")
    token_files.write_tokens(df, folder, WORDS, end_id=1)
    found = token_files.read_tokens(spark, folder).withColumn("crc", token_files.ids_crc32(F.col("ids")))
    library, start = Tokenizer.from_file(WORDS), 0
    library.encode_special_tokens = True
    for row, (doc_id, text, _) in zip(found.orderBy("doc_id").collect(), rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc_id, start, len(ids), ids)
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark):
    folder = shared_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, WORDS, 1)
    assert token_files.read_tokens(spark, folder).count() == 0
