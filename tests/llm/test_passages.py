"""Repeated passages, test-set passages and licence notices against plain searches."""

import random
import re

import numpy as np
import pyarrow as pa

from eventide.llm.license_scan import TEMPLATES, scan_licenses
from eventide.llm.pattern_search import find_passages
from eventide.llm.repeated_passages import SORT_BYTES, _anchors, _collect, remove_repeats, sorted_suffixes


def test_suffixes_are_sorted():
    made = np.random.default_rng(3)
    for size, letters in ((1, 2), (700, 2), (3000, 4), (2000, 256)):
        text = made.integers(0, letters, size).astype(np.uint8)
        padded = text.tobytes() + b"\0" * 100
        keys = [padded[i:i + 100] for i in sorted_suffixes(text)]
        assert keys == sorted(keys) and len(keys) == size


def test_repeats_equal_a_scan_of_all_passages(spark):
    made = random.Random(4)
    prose = lambda n: "".join(made.choice("abcé  ") for _ in range(n))
    shared = prose(400)
    texts = [None, "", "z" * 99, "z" * 500, shared, shared] + [
        prose(made.randrange(300)) + shared[made.randrange(200):made.randrange(200, 400)] + prose(50)
        for _ in range(40)]
    rows = [(i * 2, text, "kept") for i, text in enumerate(texts)]
    df = spark.createDataFrame(made.sample(rows, len(rows)), "doc_id long, text string, removed string")
    found = {r["doc_id"]: (bytes(r["kept"]), [tuple(x) for x in r["removed"]]) for r in remove_repeats(df).collect()}
    seen = set()
    for doc_id, text, _ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        kept, spans = found[doc_id]
        assert kept == bytes(b for b, out in zip(raw, gone) if not out)
        assert spans == [m.span() for m in re.finditer("1+", "".join(str(int(x)) for x in gone))]


def test_passage_in_many_surroundings_is_not_sorted_in_one_place(spark):
    made = random.Random(10)
    prose = lambda n: "".join(made.choices("abcdefgh ", k=n))
    shared = prose(130)
    texts = [prose(70) + shared + prose(70) for _ in range(12_000)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "chunk": [0] * len(texts)})
    counts = _anchors(table)[1].astype(np.uint32).tobytes()
    sent = _collect(3)(table, pa.table({"part": [0], "counts": pa.array([counts], pa.binary())}))
    assert max(len(x.as_py()) for x in sent["text"]) <= SORT_BYTES

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: [tuple(x) for x in r["removed"]] for r in remove_repeats(df).select("doc_id", "removed").collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        again = [at for at in range(len(text) - 99) if hash(text[at:at + 100]) in seen]
        seen.update(hash(text[at:at + 100]) for at in range(len(text) - 99))
        assert found[doc_id] == ([(again[0], again[-1] + 100)] if again else [])


def test_hits_equal_a_search_for_every_window(spark):
    made = random.Random(5)
    text = lambda n: made.choice([" ", ", ", "-"]).join(made.choice("a B cc é F1".split()) for _ in range(n))
    docs = [(0, None), (1, ""), (2, "?!")] + [(i, text(made.randrange(60))) for i in range(3, 150)]
    items = [(1, None), (2, "-"), (3, "a b"), (4, "cc")] + [(i, text(made.randrange(1, 7))) for i in range(5, 20)]
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    found = find_passages(spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, items int"),
                          spark.createDataFrame(items, "item_id long, text string"), window=4)
    for row in found.collect():
        own, hit, named = words(docs[row["doc_id"]][1]), set(), set()
        for item, content in items:
            wanted = words(content)
            for window in [wanted[i:i + 4] for i in range(max(len(wanted) - 3, 1))] if wanted else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named.add(str(item))
        assert row["n_words"] == len(own) and row["items"] == sorted(named)
        assert {i for x in row["hits"] for i in range(x["first"], x["last"] + 1)} == hit


def test_licence_notices_with_changed_words(spark):
    changed = TEMPLATES["BSD"].replace("permitted", "allowed")
    texts = ["é before. " + TEMPLATES["MIT-line"] + " after", changed, "A license to MIT students", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in scan_licenses(df).collect()}
    assert [x["license"] for x in found[0]] == ["MIT-line"]
    assert texts[0][found[0][0]["start"]:found[0][0]["end"]] == "Released under the MIT License"
    assert found[1][0]["license"] == "BSD" and 0.85 < found[1][0]["coverage"] < 1
    assert found[2] == found[3] == found[4] == []


def test_licences_of_a_family_and_whole_texts(spark):
    notice = TEMPLATES["GPL-3.0"]
    cases = [
        (notice.replace("version 3", "version 2"), ["GPL-2.0"]),
        (notice.replace("GNU", "GNU Lesser"), ["LGPL-3.0"]),
        ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0-line"]),
        ("Licensed under CC BY 9.0.", []),
        ("Released under the MIT License. Licensed under CC BY 3.0. Licensed under CC BY 4.0.",
         ["MIT-line", "CC-BY-3.0-line", "CC-BY-4.0-line"]),
        ("Released under the MIT License. " * 2, ["MIT-line"] * 2),
        *((f"Before. {TEMPLATES[name]} After.", [name]) for name in TEMPLATES)]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in scan_licenses(df).collect()}
    assert [[x["license"] for x in found[i]] for i in range(len(cases))] == [names for _, names in cases]
    assert all(x["coverage"] == 1 for i in range(6, len(cases)) for x in found[i])
