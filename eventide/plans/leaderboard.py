"""Leaderboards: score events enriched with players and products, top three per product.

* Players arrive as a changelog of JSON upserts keyed by the player id (a null
  value deletes). Scores meet the player version in force at their time (an
  as-of join), so a later rename never rewrites an earlier score.
* Products come as ``key|json`` lines loaded once; the latest line per key
  wins and the catalogue is replicated to every task (checked broadcast).
* Per product the three highest *distinct* scores are kept; an equal score
  keeps the first arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.joins import asof_join, lookup_join, validity_intervals
from eventide.operators.running import DEFAULT_BUCKET_ROWS
from eventide.operators.sketches import approx_distinct
from eventide.operators.tables import latest_per_key
from eventide.operators.topk import top_k_distinct
from eventide.operators.windows import sessions
from eventide.sources import json_codec as J
from eventide.sources.keyed_lines import split_key_value
from eventide.sources.topics import load_columns, load_records, read_topic
from eventide.streaming.runners import insert_batches, inserted_before

TOP_K = 3
LOOKUP_PRODUCT = 10007
SESSION_GAP_SECONDS = 300
SCORE_COLUMNS = ["record_ts", "player_id", "product_id", "score"]
LEADERBOARD_COLUMNS = ["product_id", "rank", "player_id", "player_name", "game_name", "score"]


# ---------------------------------------------------------------- players


def players_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed player rows; deletes and undecodable values are marked, never fatal."""
    df = load_records(spark, base_dir, "players", ["record_ts", "record_key", "value"], by_key=True)
    return decode_player_values(df).select("seq", "record_key", "is_tombstone", "decode_error",
                                      "id", "name")


def decode_player_values(df: DataFrame) -> DataFrame:
    """Add ``is_tombstone``, ``decode_error``, ``id`` and ``name`` from the JSON ``value``."""
    # Parse once into a column; the fields below read the parsed value.
    df = df.withColumn("_player", J.parse(F.col("value")))
    v = F.col("_player")
    df = df.withColumn("_is_obj", J.is_object(v))
    is_obj = F.col("_is_obj")
    tomb = F.col("value").isNull()
    return df.select(
        *[c for c in df.columns if c not in ("_player", "_is_obj")],
        tomb.alias("is_tombstone"), (~tomb & ~is_obj).alias("decode_error"),
        F.when(is_obj, J.get_integer_id(v, "id")).alias("id"),
        F.when(is_obj, J.get_string(v, "name")).alias("name"))


def player_changes(spark: SparkSession, base_dir: str, collapse: bool = True) -> DataFrame:
    """Versions and deletes of the player table (skipped values are neither).

    ``collapse=False`` keeps delivery copies, for callers whose aggregate
    ignores them (latest by ``seq``, existence of a version).
    """
    columns = ["record_ts", "record_key", "value"]
    raw = (load_records(spark, base_dir, "players", columns, by_key=True) if collapse
           else load_columns(spark, base_dir, "players", columns))
    df = decode_player_values(raw)
    return df.filter(F.col("is_tombstone") | ~F.col("decode_error")).select(
        "seq", "record_ts", "record_key", "is_tombstone", "id", "name")


def player_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current player table: the latest version per key; a delete removes the key."""
    # The latest change by seq is the same with or without copies: no copy pass needed.
    latest = latest_per_key(player_changes(spark, base_dir, collapse=False), ["record_key"], ["seq"],
                            ["record_ts", "is_tombstone", "id", "name"])
    return latest.filter(~F.col("is_tombstone")).select(
        "record_key", F.col("id").alias("player_id"), "name", "seq", "record_ts")


def player_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player version with the time it took effect and was replaced."""
    intervals = validity_intervals(player_changes(spark, base_dir), ["record_key"],
                                   "record_ts", "seq")
    return intervals.filter(~F.col("is_tombstone")).select(
        "record_key", F.col("seq").alias("version_seq"), "name", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def player_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player key that ever had a version: 1 while live, 0 after a delete.

    An update retracts the old count and adds the new one, so the final count
    is decided by the latest change; keys that fell to 0 stay.
    """
    return count_players(player_changes(spark, base_dir, collapse=False))


def count_players(changes: DataFrame) -> DataFrame:
    """The count of each player key from its changes, batch or stream; copies don't matter."""
    agg = changes.groupBy("record_key").agg(
        F.max_by(F.col("is_tombstone"), F.col("seq")).alias("_deleted"),
        F.count(F.when(~F.col("is_tombstone"), 1)).alias("_versions"))
    return agg.filter(F.col("_versions") > 0).select(
        "record_key", F.when(F.col("_deleted"), 0).otherwise(1).cast("long").alias("player_count"))


# ---------------------------------------------------------------- products


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product lookup table from ``key|json`` lines; the latest line per key wins."""
    df = read_topic(spark, base_dir, "products")
    key, value = split_key_value(F.col("line"))
    df = df.select("line_no", key.alias("product_key"), value.alias("_value"))
    df = df.withColumn("_parsed", J.parse(F.col("_value")))
    v = F.col("_parsed")
    lines = df.select("line_no", "product_key", "_value",
                      J.is_object(v).alias("_is_obj"),
                      J.get_integer_id(v, "id").alias("product_id"),
                      J.get_string(v, "name").alias("name"))
    changes = lines.filter(F.col("product_key").isNotNull()
                           & ((F.col("_value") == "") | F.col("_is_obj")))
    latest = latest_per_key(changes.withColumn("_deleted", F.col("_value") == ""),
                            ["product_key"], ["line_no"], ["_deleted", "product_id", "name"])
    return latest.filter(~F.col("_deleted")).select("product_key", "product_id", "name", "line_no")


def score_product_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores with the product name from the replicated catalogue (inner lookup)."""
    scores = load_records(spark, base_dir, "score_events", ["player_id", "product_id", "score"])
    catalog = product_catalog(spark, base_dir).select("product_key", F.col("name").alias("product_name"))
    joined = lookup_join(scores, catalog,
                         F.col("product_id").cast("string") == F.col("product_key"))
    return joined.select("seq", "player_id", "product_id", "score", "product_name")


# ---------------------------------------------------------------- scores


def _scores(spark: SparkSession, base_dir: str, where=None) -> DataFrame:
    return load_records(spark, base_dir, "score_events",
                        SCORE_COLUMNS, where=where)


def _scores_asof(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    scores = load_columns(spark, base_dir, "score_events", SCORE_COLUMNS).withColumn(
        "_player_key", F.col("player_id").cast("string"))
    changes = player_changes(spark, base_dir, collapse=False).select(
        F.col("record_key").alias("_change_key"), F.col("record_ts").alias("_change_ts"),
        F.col("seq").alias("_change_seq"), F.col("is_tombstone").alias("_deleted"),
        F.col("name").alias("_change_name"))
    return asof_join(scores, changes, [("_player_key", "_change_key")], "record_ts",
                     "_change_ts", "_change_seq", how=how, collapse_copies=True)


def score_player_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores with the player's name as of the score's time; no live player drops it."""
    joined = _scores_asof(spark, base_dir, "inner").filter(~F.col("_deleted"))
    return joined.select("seq", "record_ts", "player_id", "product_id", "score",
                         F.col("_change_name").alias("player_name"))


def score_player_asof_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score with the player's name as of its time, and whether a live version matched."""
    joined = _scores_asof(spark, base_dir, "left")
    matched = F.coalesce(~F.col("_deleted"), F.lit(False))
    return joined.select("seq", "record_ts", "player_id", "product_id", "score",
                         matched.alias("matched"),
                         F.when(matched, F.col("_change_name")).alias("player_name"))


def _scored_versions(spark: SparkSession, base_dir: str, collapse: bool = True) -> DataFrame:
    """Complete scores whose player is live at their time and whose product is listed.

    Only ids travel with the scores (the matched player version's ``seq`` and
    the product key), so every shuffle before the top-k carries fixed-width
    rows; names are attached to the few winning rows afterwards.
    ``collapse=False`` keeps delivery copies for callers that ignore them.
    """
    complete = (F.col("player_id").isNotNull() & F.col("product_id").isNotNull()
                & F.col("score").isNotNull())
    scores = load_columns(spark, base_dir, "score_events", SCORE_COLUMNS, where=complete)
    scores = scores.withColumn("_player_key", F.col("player_id").cast("string"))
    changes = player_changes(spark, base_dir, collapse=False).select(
        F.col("record_key").alias("_change_key"), F.col("record_ts").alias("_change_ts"),
        F.col("seq").alias("_change_seq"), F.col("is_tombstone").alias("_deleted"))
    live = asof_join(scores, changes, [("_player_key", "_change_key")], "record_ts", "_change_ts",
                     "_change_seq", collapse_copies=collapse).filter(~F.col("_deleted"))
    listed = product_catalog(spark, base_dir).select("product_key")
    return lookup_join(live, listed, F.col("product_id").cast("string") == F.col("product_key"))


def _named(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Attach player and product names to rows carrying ``_change_seq`` and ``product_id``.

    Both ids came from those tables, so inner joins keep every row and let the
    planner replicate whichever side is small (the winning rows, usually).
    """
    names = player_changes(spark, base_dir).select(
        F.col("seq").alias("_change_seq"), F.col("name").alias("player_name"))
    catalog = product_catalog(spark, base_dir).select(
        "product_key", F.col("name").alias("game_name"))
    out = rows.join(names, "_change_seq")
    return out.join(catalog, F.col("product_id").cast("string") == F.col("product_key"))


def enriched_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete scores with the player's name at that time and the product name."""
    rows = _scored_versions(spark, base_dir).select(
        "seq", "record_ts", "player_id", "product_id", "score", "_change_seq")
    return _named(spark, base_dir, rows).select(
        "seq", "record_ts", "player_id", "product_id", "score", "player_name", "game_name")


def _top(spark: SparkSession, base_dir: str, k: int, product_id: int | None = None) -> DataFrame:
    # The top-k keeps the first arrival per distinct score, which copies cannot
    # change, so none are removed.
    rows = _scored_versions(spark, base_dir, collapse=False)
    if product_id is not None:
        rows = rows.filter(F.col("product_id") == product_id)
    top = top_k_distinct(rows, ["product_id"], "score", "seq", ["player_id", "_change_seq"], k=k)
    return _named(spark, base_dir, top).select(*LEADERBOARD_COLUMNS)


def leaderboard_top3(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The three highest distinct scores per product with who set them."""
    return _top(spark, base_dir, k)


def _entrants(rows: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Rows that enter the top ``k`` of their group on arrival; scores are distinct in a group.

    The places are filled as in an insertion sort. The first holds the highest score so far
    (``_place0``); each arrival, or the entry it displaces, moves on to the next place, and
    ``_leaves`` is what falls out of the last one. So each place is a running maximum.
    """
    before = Window.partitionBy(*group_cols).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_leaves", F.struct("score", "seq", "player_id"))
    for place in range(k):
        held = f"_place{place}"
        rows = rows.withColumn(held, F.max("_leaves").over(before))
        both = F.col(held).isNotNull() & F.col("_leaves").isNotNull()
        rows = rows.withColumn("_leaves", F.when(both, F.least(held, "_leaves")))
    return rows.filter(F.col("_leaves").isNull() | (F.col("_leaves.seq") != F.col("seq")))


def leaderboard_changes(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Every score that enters its product's top ``k`` on arrival, its rank, and the entry it pushes out.

    An equal score never enters again, so only the first arrival of each distinct score is
    looked at. What doesn't enter the top ``k`` of its own span of ``seq`` can't enter the
    board, so a busy product is first thinned out span by span, in parallel.
    """
    rows = _scored_versions(spark, base_dir, collapse=False)
    firsts = rows.groupBy("product_id", "score").agg(
        F.min("seq").alias("seq"), F.min_by("player_id", "seq").alias("player_id"),
        F.min_by("_change_seq", "seq").alias("_change_seq"))
    firsts = firsts.withColumn("_span", F.floor(F.col("seq") / DEFAULT_BUCKET_ROWS))
    board = _entrants(_entrants(firsts, ["product_id", "_span"], k), ["product_id"], k)
    higher = sum((F.coalesce((F.col(f"_place{i}.score") > F.col("score")).cast("int"), F.lit(0)) for i in range(k)), F.lit(1))
    entered = board.select(
        "seq", "product_id", higher.cast("int").alias("rank"), "player_id", "score", "_change_seq",
        F.col("_leaves.seq").alias("out_seq"), F.col("_leaves.player_id").alias("out_player_id"),
        F.col("_leaves.score").alias("out_score"))
    return _named(spark, base_dir, entered).select(
        "seq", "product_id", "game_name", "rank", "player_id", "player_name", "score", "out_seq", "out_player_id",
        "out_score")


def write_leaderboard_changes(spark: SparkSession, base_dir: str, out_dir: str, run: int) -> None:
    """Append the changes that earlier runs haven't written yet; a finished run isn't repeated."""
    changes = leaderboard_changes(spark, base_dir)
    written = inserted_before(spark, out_dir, run)
    insert_batches(out_dir)(changes if written is None else changes.join(written.select("seq"), "seq", "left_anti"), run)


def leaderboard_lookup(spark: SparkSession, base_dir: str,
                       product_id: int = LOOKUP_PRODUCT) -> DataFrame:
    """Point query: the current top three of one product, or nothing.

    The product filter is applied to the scores before ranking, so only that
    product's rows are ranked.
    """
    return _top(spark, base_dir, TOP_K, product_id)


def leaderboard_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of products holding a leaderboard."""
    return leaderboard_top3(spark, base_dir).agg(
        F.count_distinct("product_id").alias("key_count"))


def leaderboard_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's leaderboard as a JSON list under the product key, nulls omitted."""
    top = leaderboard_top3(spark, base_dir)
    entry = F.struct("player_id", "product_id", "player_name", "game_name", "score")
    # At most k rows per product reach the list.
    grouped = top.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", entry.alias("e")))).alias("_entries"))
    return grouped.select(
        F.col("product_id").cast("string").alias("record_key"),
        J.encode_struct(F.transform("_entries", lambda x: x["e"])).alias("value"))


def _complete_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, base_dir, where=F.col("player_id").isNotNull()
                   & F.col("product_id").isNotNull() & F.col("score").isNotNull())


def player_best_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player and product: plays, best score, and when the best was first reached."""
    df = _complete_scores(spark, base_dir)
    best = F.max(F.struct(F.col("score"), (-F.unix_micros("record_ts")).alias("neg_t")))
    agg = df.groupBy("player_id", "product_id").agg(F.count(F.lit(1)).alias("events"),
                                                    best.alias("_best"))
    return agg.select("player_id", "product_id", "events",
                      F.col("_best.score").alias("best_score"),
                      F.timestamp_micros(-F.col("_best.neg_t")).alias("first_best_at"))


def daily_product_top3(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Daily leaderboards: per UTC day and product, the three highest distinct scores.

    Copies cannot change the first arrival per distinct score, so none are removed.
    """
    complete = (F.col("player_id").isNotNull() & F.col("product_id").isNotNull()
                & F.col("score").isNotNull())
    df = load_columns(spark, base_dir, "score_events",
                      ["record_ts", "player_id", "product_id", "score"], where=complete)
    df = df.withColumn("day", utc_day(F.col("record_ts")))
    top = top_k_distinct(df, ["day", "product_id"], "score", "seq", ["player_id"], k=k)
    return top.select("day", "product_id", "rank", "player_id", "score", "seq")


def product_popularity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each UTC day's products ranked by distinct players, then by score events.

    Equal products share a rank. Only the daily sums are ranked, one row per product.
    """
    df = load_records(spark, base_dir, "score_events", ["record_ts", "player_id", "product_id"],
                      where=F.col("product_id").isNotNull())
    sums = df.groupBy(utc_day(F.col("record_ts")).alias("day"), "product_id").agg(
        F.count_distinct("player_id").alias("players"), F.count(F.lit(1)).alias("events"))
    order = Window.partitionBy("day").orderBy(F.desc("players"), F.desc("events"))
    return sums.withColumn("rank", F.rank().over(order))


def player_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the players who started on a day came back on each later day, zeros included.

    Events shrink to one row per player and day before anything else; copies don't matter.
    """
    df = load_columns(spark, base_dir, "score_events", ["record_ts", "player_id"], where=F.col("player_id").isNotNull())
    days = df.select("player_id", utc_day(F.col("record_ts")).alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("player_id")))
    active = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active"))
    last = active.agg(F.max(F.date_add("cohort_day", F.col("day_offset"))).alias("_last"))
    grid = active.filter("day_offset = 0").join(F.broadcast(last)).select(  # the last day is a single row
        "cohort_day", F.col("active").alias("players"),
        F.explode(F.sequence(F.lit(0), F.date_diff("_last", "cohort_day"))).alias("day_offset"))
    back = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_day", "day_offset"], "left").select(
        "cohort_day", "day_offset", "players", back.alias("active"), (back / F.col("players")).alias("retention"))


def player_sessions(spark: SparkSession, base_dir: str,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each player's activity sessions, split by more than ``gap`` of inactivity."""
    df = _scores(spark, base_dir, where=F.col("player_id").isNotNull())
    return sessions(df, ["player_id"], "record_ts", gap_seconds, {"total_score": F.col("score")})


def approx_distinct_players_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct players per product from mergeable HyperLogLog sketches.

    Copies and repeated players cannot add to a distinct count, so the raw
    topic is read without collapsing copies.
    """
    df = read_topic(spark, base_dir, "score_events").select("player_id", "product_id")
    df = df.filter(F.col("product_id").isNotNull())
    return approx_distinct(df, ["product_id"], "player_id", "distinct_players")


def write_leaderboard_topic(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write each product's leaderboard as a keyed JSON record to an output topic folder."""
    leaderboard_json_export(spark, base_dir).write.mode("append").json(out_dir)


def decode_players_counted(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write decoded player rows and return how many were deletes and decode errors.

    The counters ride along the write as observed metrics, so the data is read once.
    """
    from pyspark.sql import Observation
    obs = Observation("players_decode")
    rows = players_decode(spark, base_dir).observe(
        obs, F.count(F.when(F.col("decode_error"), 1)).alias("decode_errors"),
        F.count(F.when(F.col("is_tombstone"), 1)).alias("tombstones"),
        F.count(F.lit(1)).alias("records"))
    rows.write.mode("append").parquet(out_dir)
    return obs.get


def player_rename_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player key that ever had a version: how its profile changed over time.

    Versions in ``(record_ts, seq)`` order: number of versions, distinct
    non-null names used, the first name, the current name (null when the key
    is deleted now) and whether the latest change is a delete.
    """
    changes = player_changes(spark, base_dir)
    order = F.struct("record_ts", "seq")
    versions = F.when(~F.col("is_tombstone"), F.struct("record_ts", "seq", "name"))
    agg = changes.groupBy("record_key").agg(
        F.count(F.when(~F.col("is_tombstone"), 1)).alias("versions"),
        F.count_distinct(F.when(~F.col("is_tombstone"), F.col("name"))).alias("names"),
        F.min(versions).alias("_first"),
        F.max_by(F.struct("is_tombstone", "name"), order).alias("_last"))
    return agg.filter(F.col("versions") > 0).select(
        "record_key", "versions", "names", F.col("_first.name").alias("first_name"),
        F.when(~F.col("_last.is_tombstone"), F.col("_last.name")).alias("current_name"),
        F.col("_last.is_tombstone").alias("deleted"))
