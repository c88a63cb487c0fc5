"""Stateless jobs and simple aggregates over generic records."""

from eventide.plans import generic, greeting
from topics import landing


def _records(spark, rows):
    return landing(spark, {"model_records": rows})


def test_filter_keeps_above_ten(spark):
    base = _records(spark, [{"int_field": 11}, {"int_field": 8}, {"int_field": 10}, {"int_field": None}])
    assert [r["seq"] for r in generic.filter_int_field(spark, base).collect()] == [1]


def test_map_and_map_values(spark):
    base = _records(spark, [{"record_key": "test-key", "name": "test", "int_field": 10, "double_field": 5.5},
                            {"record_key": None, "name": None, "int_field": 2147483647, "double_field": None}])
    mapped = {r["seq"]: (r["new_key"], r["name"], r["some_enriched_data"])
              for r in generic.map_enriched(spark, base).collect()}
    assert mapped == {1: ("test-key_enriched", "enriched-data", 15.5), 2: ("null_enriched", "enriched-data", None)}
    values = {r["seq"]: (r["record_key"], r["name"], r["int_field_doubled"])
              for r in generic.map_values_upper(spark, base).collect()}
    assert values == {1: ("test-key", "TEST", 20), 2: (None, None, 4294967294)}


def test_select_key(spark):
    base = _records(spark, [{"name": "Alice"}, {"name": "Bob"}, {"name": "Alice"}, {"name": None},
                            {"name": ""}, {"name": "  "}])
    keys = {r["seq"]: (r["key"], r["name"]) for r in generic.select_key_by_name(spark, base).collect()}
    assert keys == {1: ("Alice", "Alice"), 2: ("Bob", "Bob"), 3: ("Alice", "Alice"),
                    4: ("UNKNOWN", None), 5: ("UNKNOWN", ""), 6: ("  ", "  ")}


def test_flat_map_words(spark):
    base = _records(spark, [{"record_key": "k", "name": "John Doe Smith"}, {"name": ""}, {"name": None},
                            {"record_key": "m", "name": "\t Anna \x0b Maria\n"},
                            {"name": "A\u00a0B"}])  # a non-breaking space does not split
    words = sorted((r["seq"], r["position"], r["key"], r["word"])
                   for r in generic.flat_map_words(spark, base).collect())
    assert words == [(1, 0, "john", "John"), (1, 1, "doe", "Doe"), (1, 2, "smith", "Smith"),
                     (4, 0, "anna", "Anna"), (4, 1, "maria", "Maria"), (5, 0, "a\u00a0b", "A\u00a0B")]
    values = sorted((r["seq"], r["position"], r["record_key"], r["word"])
                    for r in generic.flat_map_values_words(spark, base).collect())
    assert values[:3] == [(1, 0, "k", "John"), (1, 1, "k", "Doe"), (1, 2, "k", "Smith")]


def test_branching_first_match_wins(spark):
    names = ["Uppercase", "lowercase", "@-I-go-to-default-branch", None, "Ab ", "A\nb", " A", "Émile"]
    base = _records(spark, [{"name": n} for n in names])
    got = {r["seq"]: r["branch"] for r in generic.branch_by_case(spark, base).collect()}
    assert got == {1: "uppercase", 2: "lowercase", 3: "default", 4: "default", 5: "uppercase",
                   6: "default", 7: "default", 8: "default"}


def test_route_by_country(spark):
    base = _records(spark, [{"record_key": "USA"}, {"record_key": None}, {"record_key": ""},
                            {"record_key": " \t"}, {"record_key": "\tPL"}, {"record_key": "usa"}])
    got = {r["seq"]: (r["record_key"], r["topic"]) for r in generic.route_by_country(spark, base).collect()}
    assert got == {1: ("USA", "USA"), 2: (None, "unknown-country"), 3: ("", "unknown-country"),
                   4: (" \t", "unknown-country"), 5: ("\tPL", "\tPL"), 6: ("usa", "usa")}


def test_count_by_key_skips_null_and_copies(spark):
    rows = [{"seq": 1, "record_key": "key-1"}, {"seq": 2, "record_key": "key-2"},
            {"seq": 3, "record_key": "key-2"}, {"seq": 3, "record_key": "key-2"},
            {"seq": 4, "record_key": None}]
    base = _records(spark, rows)
    got = {r["record_key"]: r["count"] for r in generic.count_by_key(spark, base).collect()}
    assert got == {"key-1": 1, "key-2": 2}


def test_reduce_and_its_changelog(spark):
    rows = [{"name": "Alice", "double_field": 10.0}, {"name": "Bob", "double_field": 20.0},
            {"name": "Alice", "double_field": 7.0}, {"name": None, "double_field": 25.0},
            {"name": None, "double_field": 3.0}, {"name": "Solo", "double_field": None},
            {"name": "Nul", "double_field": None}, {"name": "Nul", "double_field": 2.0}]
    base = _records(spark, rows)
    reduced = {r["group_key"]: (r["name"], r["double_sum"]) for r in generic.reduce_by_name(spark, base).collect()}
    assert reduced == {"Alice": ("Alice", 17.0), "Bob": ("Bob", 20.0), "UNKNOWN": (None, 28.0),
                       "Solo": ("Solo", None), "Nul": ("Nul", 2.0)}
    log = sorted((r["seq"], r["group_key"], r["double_sum"])
                 for r in generic.name_sum_changelog(spark, base).collect())
    assert log == [(1, "Alice", 10.0), (2, "Bob", 20.0), (3, "Alice", 17.0), (4, "UNKNOWN", 25.0),
                   (5, "UNKNOWN", 28.0), (6, "Solo", None), (7, "Nul", None), (8, "Nul", 2.0)]


def test_greeting(spark):
    base = landing(spark, {"user_names": [{"value": "Dawid"}, {"value": ""}, {"value": None},
                                          {"value": " Zoë "}]})
    got = {r["seq"]: r["greeting"] for r in greeting.greeting_job(spark, base).collect()}
    assert got == {1: "Hello Dawid!", 2: "Hello !", 3: "Hello null!", 4: "Hello  Zoë !"}


def test_ordered_fold_with_and_without_merger(spark):
    from eventide.operators.fold import Fold
    rows = [{"record_key": "k", "name": n, "int_field": i, "my_enum_field": "ONE"}
            for n, i in [("a", 1), ("b", 2), ("c", None), ("d", 4)]]
    rows.append({"record_key": None, "name": "z", "int_field": 9})
    base = _records(spark, rows)
    merged = generic.ordered_fold_per_key(spark, base).collect()
    sequential = generic.ordered_fold_per_key(
        spark, base, Fold(generic.KEY_SUMMARY_FOLD.initializer, generic.KEY_SUMMARY_FOLD.aggregator)).collect()
    import json
    for result in (merged, sequential):
        assert len(result) == 1
        acc = json.loads(result[0]["result"])
        assert acc["records"] == 4 and acc["int_total"] == 7
        assert acc["first_name"] == "a" and acc["last_name"] == "d"
