"""Language identification on made-up languages."""

import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.language_id import fit, gram_hashes, predict, spaced


def made_words(made, letters, n=300):
    return ["".join(made.choice(letters) for _ in range(made.randrange(2, 8))) for _ in range(n)]


def test_held_out_texts_and_unseen_words_are_told_apart(spark):
    made = random.Random(3)
    words = {"aa": made_words(made, "abcdeé"), "bb": made_words(made, "bcdefö"), "cc": made_words(made, "дежзий")}
    text = lambda lang: " ".join(made.choice(words[lang]) for _ in range(40)).title() + " 2024 — ok?"
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(words) * 60)]
    model = fit(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    found = predict(spark.createDataFrame(rows[120:], "doc_id long, text string, lang string"), model).collect()
    assert len(found) == 60 and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    unseen = spark.createDataFrame([("aéaéaéaéa",), ("öföföföfö",), ("ййййй",)], "text string")
    assert [r["lang_pred"] for r in predict(unseen, model).collect()] == ["aa", "bb", "cc"]


def test_odd_texts_and_clashing_columns(spark):
    made = random.Random(4)
    learned = spark.createDataFrame([(1, "one two", "en"), (2, "eins zwei", "de"), (2, "eins zwei", "de"),
                                     (None, "eins", "de"), (4, None, "de"), (5, "three", None)],
                                    "doc_id long, text string, lang string")
    model = fit(learned)
    rows = [(None, 1), ("", 2), ("12 !? 🙂", 3), ("one", 4), ("zwei " * 200_000, 5), ("ß" * 100_000, 6)]
    docs = spark.createDataFrame(rows, "text string, score int")
    docs = docs.withColumns({"_text_score": F.col("score"), "Lang_Pred": F.lit("old")})
    found = predict(docs, model)
    assert found.columns == ["text", "_text_score", "lang_pred", "score"]
    own = {r["_text_score"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert [own[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert own[4][0] == "en" and own[5][0] == "de" and own[6][0] in ("de", "en")


def test_nothing_learned_and_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit(empty)
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert predict(one, model).first()["lang_pred"] == "und"
    assert predict(empty, model).count() == 0


def test_model_size_is_bounded(spark):
    made = random.Random(5)
    rows = [(i, " ".join(made_words(made, "abcdefgh", 50)), "x") for i in range(40)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), entries=500)
    assert 0 < sum(len(table.lang) for table in model.tables.values()) <= 500


def test_character_ngrams_follow_characters_and_not_bytes():
    def grams(*words):
        ends = np.cumsum([0] + [len(word.encode()) for word in words])
        raw, offsets = spaced(np.frombuffer("".join(words).encode(), np.uint8), ends)
        return gram_hashes(raw, offsets[:-1] + 1, offsets[1:] - 1, 3)

    hashes, word = grams("é", "añb")  # " é " and " añ", "añb", "ñb "
    assert word.tolist() == [0, 1, 1, 1] and len(set(hashes.tolist())) == 4
    assert grams("añb")[0].tolist() == hashes[1:].tolist()
