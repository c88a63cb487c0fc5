"""Orders and payments: validation, time-bounded matching, tables and summaries.

Orders are keyed by their record key; payments are validated (a payload and
an order id are required) and re-keyed by the order id they pay. Matching is
on that key plus a time condition, planned as a time-bucketed range join so a
busy order key never pairs all of its rows with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import add_seconds, hour_start, time_bucket
from eventide.operators.joins import asof_join, range_join
from eventide.operators.running import RunningAgg, running_aggregates
from eventide.operators.tables import latest_per_key, signed_changes
from eventide.sources.sinks import write_dead_letters
from eventide.sources.topics import load_columns, load_records, read_topic, records

# A payment pays an order stamped up to this long before it.
MATCH_WINDOW_SECONDS = 600
UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_STATUS = "UNKNOWN"
LOOKUP_CUSTOMER = "c-00-0000001"
# Time bucket of the order/payment range joins (twice the match window).
BUCKET_SECONDS = 1200
# Amounts that differ by less are equal.
HALF_A_CENT = 0.005

ORDER_COLUMNS = ["record_ts", "record_key", "customer_id", "amount", "status"]
STATUS_COLUMNS = ["order_seq", "order_id", "customer_id", "order_amount", "order_status", "payment_seq",
                  "payment_id", "payment_amount", "payment_status", "method", "join_status"]
PAYMENT_COLUMNS = ["record_ts", "record_key", "payment_id", "order_id", "amount", "status", "method"]


def orders(spark: SparkSession, base_dir: str, collapse: bool = True) -> DataFrame:
    """Order records with a key, as ``order_*`` columns.

    ``collapse=False`` leaves delivery copies in, for a caller whose first
    shuffle removes them.
    """
    load = load_records if collapse else load_columns
    df = load(spark, base_dir, "order_events", ORDER_COLUMNS)
    return df.filter(F.col("record_key").isNotNull()).select(
        F.col("seq").alias("order_seq"), F.col("record_key").alias("order_key"),
        F.col("record_ts").alias("order_ts"), F.col("customer_id"),
        F.col("amount").alias("order_amount"), F.col("status").alias("order_status"))


def payment_reason(payment_id: Column, order_id: Column, amount: Column, status: Column,
                   method: Column) -> Column:
    """Why a payment is rejected: ``null_payload``, ``missing_order_id``, or null when valid."""
    null_payload = (payment_id.isNull() & order_id.isNull() & amount.isNull()
                    & status.isNull() & method.isNull())
    return F.when(null_payload, F.lit("null_payload")).when(
        order_id.isNull(), F.lit("missing_order_id"))


def valid_payments(spark: SparkSession, base_dir: str, collapse: bool = True) -> DataFrame:
    """Payments with a payload and an order id, re-keyed by the order id."""
    load = load_records if collapse else load_columns
    df = load(spark, base_dir, "payment_events", PAYMENT_COLUMNS)
    df = df.filter(F.col("payment_id").isNotNull() & F.col("order_id").isNotNull())
    return df.select(
        F.col("seq").alias("payment_seq"), F.col("order_id").alias("payment_order_id"),
        F.col("record_ts").alias("payment_ts"), "payment_id",
        F.col("amount").alias("payment_amount"), F.col("status").alias("payment_status"),
        "method")


def join_status(payment_status: Column) -> Column:
    return (F.when(payment_status == "SUCCESS", F.lit("PAYMENT_PAID"))
            .when(payment_status == "FAILED", F.lit("PAYMENT_FAILED"))
            .otherwise(F.lit("PENDING_PAYMENT")))


def _matched_orders(spark: SparkSession, base_dir: str, before_seconds: int,
                    after_seconds: int) -> DataFrame:
    """Every order with each valid payment stamped in [order - before, order + after].

    Seen from the payment, the order must lie in [payment - after, payment + before],
    so payments are the ranges and orders the points; a left join keeps each
    unmatched order once with null payment columns.
    """
    o = orders(spark, base_dir, collapse=False)
    p = valid_payments(spark, base_dir, collapse=False).withColumns({
        "_lo": add_seconds(F.col("payment_ts"), -after_seconds),
        "_hi": add_seconds(F.col("payment_ts"), before_seconds),
    })
    joined = range_join(o, p, [("order_key", "payment_order_id")], "order_ts", "_lo", "_hi",
                        BUCKET_SECONDS, how="left", closed=True, collapse_copies=True)
    return joined.drop("_lo", "_hi")


def _status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _matched_orders(spark, base_dir, 0, MATCH_WINDOW_SECONDS)
    return rows.withColumns({"join_status": join_status(F.col("payment_status")), "order_id": F.col("order_key")})


def order_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with each payment made 0 to 10 minutes after it, and the payment state."""
    return _status_rows(spark, base_dir).select(*STATUS_COLUMNS)


def order_payment_status_open_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``order_payment_status``, but an unmatched order waits until its window has closed.

    The data ends at the largest time of any keyed order or valid payment; an order whose
    ten minutes reach that time may still be paid.
    """
    end = (orders(spark, base_dir, collapse=False).select(F.col("order_ts").alias("ts"))
           .unionByName(valid_payments(spark, base_dir, collapse=False).select(F.col("payment_ts").alias("ts")))
           .agg(F.max("ts").alias("_end")))
    closed = add_seconds(F.col("order_ts"), MATCH_WINDOW_SECONDS) < F.col("_end")
    rows = _status_rows(spark, base_dir).join(F.broadcast(end))  # the end is a single row
    return rows.filter(F.col("payment_seq").isNotNull() | closed).select(*STATUS_COLUMNS)


def order_status_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order hour and payment state: rows, distinct orders, and paid amount."""
    rows = _status_rows(spark, base_dir)
    paid = F.when(F.col("join_status") == "PAYMENT_PAID", F.col("payment_amount"))
    return rows.groupBy(hour_start(F.col("order_ts")).alias("hour_start"), "join_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_seq").alias("orders"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid_amount"))


def order_payment_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer match: pairs, unmatched orders, and valid payments matching no order."""
    left = _matched_orders(spark, base_dir, 0, MATCH_WINDOW_SECONDS).select(
        "order_seq", "order_key", "order_ts", "payment_seq", "payment_order_id", "payment_ts",
        "payment_status")
    matched_payments = left.filter(F.col("payment_seq").isNotNull()).select("payment_seq")
    lonely = (valid_payments(spark, base_dir)
              .join(matched_payments, "payment_seq", "left_anti")
              .select(F.lit(None).cast("long").alias("order_seq"),
                      F.lit(None).cast("string").alias("order_key"),
                      F.lit(None).cast("timestamp").alias("order_ts"),
                      "payment_seq", "payment_order_id", "payment_ts", "payment_status"))
    return left.unionByName(lonely)


def payment_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with payments within 10 minutes either way; earlier payments are suspect."""
    rows = _matched_orders(spark, base_dir, MATCH_WINDOW_SECONDS, MATCH_WINDOW_SECONDS)
    label = (F.when(F.col("payment_seq").isNull(), F.lit("PENDING_PAYMENT"))
             .when(F.col("payment_ts") < F.col("order_ts"), F.lit("FRAUD_SUSPECTED"))
             .otherwise(F.lit("VALID_PAYMENT")))
    return rows.select("order_seq", "payment_seq", "order_key", "order_ts", "payment_ts",
                       label.alias("label"))


def order_payment_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the first valid payment stamped strictly after it, else ABANDONED."""
    joined = asof_join(orders(spark, base_dir, collapse=False),
                       valid_payments(spark, base_dir, collapse=False).select(
                           "payment_order_id", "payment_ts", "payment_seq"),
                       [("order_key", "payment_order_id")], "order_ts", "payment_ts", "payment_seq",
                       how="left", backward=True, collapse_copies=True)
    status = F.when(F.col("payment_seq").isNull(), F.lit("ABANDONED")).otherwise(F.lit("MATCHED"))
    return joined.select("order_seq", "order_key", "order_ts", "payment_seq", "payment_ts",
                         status.alias("status"))


def order_lifecycle_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and payments as one time-ordered log per order key.

    Each step shows the status of the latest order record and of the latest valid
    payment so far; at equal times orders come first, then the smaller ``seq``.
    """
    o = orders(spark, base_dir, collapse=False).select(
        "order_key", F.lit("order").alias("source"), F.col("order_seq").alias("seq"),
        F.col("order_ts").alias("event_ts"), F.struct("order_status").alias("_order"))
    p = valid_payments(spark, base_dir, collapse=False).select(
        F.col("payment_order_id").alias("order_key"), F.lit("payment").alias("source"),
        F.col("payment_seq").alias("seq"), F.col("payment_ts").alias("event_ts"),
        F.struct("payment_status").alias("_payment"))
    # A status may be null and still replace the one before, so it travels in a struct.
    log = running_aggregates(
        o.unionByName(p, allowMissingColumns=True), ["order_key"], ["event_ts", "source", "seq"],
        [RunningAgg("step", "count", F.lit(1)), RunningAgg("_order_now", "last", F.col("_order")),
         RunningAgg("_payment_now", "last", F.col("_payment"))],
        bucket=time_bucket(F.col("event_ts"), BUCKET_SECONDS), collapse_copies=True)
    return log.select("order_key", "step", "source", "seq", "event_ts",
                      F.col("_order_now.order_status"), F.col("_payment_now.payment_status"))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid payments that no earlier order explains (unknown order, or only later ones)."""
    # The first order time per key ignores copies.
    first_order = orders(spark, base_dir, collapse=False).groupBy("order_key").agg(
        F.min("order_ts").alias("_first_order_ts"))
    p = valid_payments(spark, base_dir).join(
        first_order, F.col("payment_order_id") == F.col("order_key"), "left")
    reason = F.when(F.col("order_key").isNull(), F.lit("unknown_order")).when(
        F.col("_first_order_ts") >= F.col("payment_ts"), F.lit("precedes_order"))
    return (p.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("payment_seq", "payment_id", F.col("payment_order_id").alias("order_id"),
                    "payment_ts", F.col("payment_status").alias("status"), "reason"))


def payment_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment record with its validity, rejection reason and new key."""
    df = load_records(spark, base_dir, "payment_events", PAYMENT_COLUMNS)
    reason = payment_reason(F.col("payment_id"), F.col("order_id"), F.col("amount"),
                            F.col("status"), F.col("method"))
    return df.select("seq", "record_key",
                     F.when(reason.isNull(), F.col("order_id")).alias("new_key"),
                     reason.isNull().alias("valid"), reason.alias("reason"))


def order_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state per order key: the latest arrival wins; ``events`` counts its records."""
    df = load_records(spark, base_dir, "order_events", ORDER_COLUMNS)
    df = df.filter(F.col("record_key").isNotNull()).withColumnRenamed("record_key", "order_key")
    latest = latest_per_key(df, ["order_key"], ["seq"],
                            ["record_ts", "customer_id", "amount", "status"], count_as="events")
    return latest.select("order_key", "seq", "record_ts", "customer_id", "amount", "status",
                         "events")


def order_moves(order_events: DataFrame) -> DataFrame:
    """What each order record adds to and takes from the orders and amounts per status.

    Amounts are decimals of six places, so what an order leaves behind is exactly 0.
    """
    changes = order_events.select(
        "seq", "record_key", F.coalesce("status", F.lit(UNKNOWN_STATUS)).alias("status"),
        F.col("amount").try_cast("decimal(28,6)").alias("amount"))
    return signed_changes(changes, "record_key", "seq", "status", ["amount"], collapse_copies=True)


def order_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders and their amount per status, after every record that touches the status."""
    moves = order_moves(read_topic(spark, base_dir, "order_events"))
    board = running_aggregates(moves, ["status"], "seq", [
        RunningAgg("orders", "sum", F.col("members")), RunningAgg("total", "sum", F.col("amount"))])
    return board.select("seq", "status", "orders", F.col("total").cast("double").alias("amount"))


def _customer_orders(spark: SparkSession, base_dir: str, customer: str | None = None,
                     collapse: bool = True) -> DataFrame:
    df = read_topic(spark, base_dir, "order_events").select(
        "seq", "customer_id", "amount", "status")
    if customer is not None:
        # Filter before collapsing copies so the predicate reaches the file scan;
        # the UNKNOWN group also holds the records without a customer.
        cond = F.col("customer_id") == customer
        if customer == UNKNOWN_CUSTOMER:
            cond = cond | F.col("customer_id").isNull()
        df = df.filter(cond)
    if collapse:
        df = records(df)
    return df.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(UNKNOWN_CUSTOMER))) \
             .withColumn("_completed", F.when(F.col("status") == "COMPLETED",
                                              F.coalesce(F.col("amount"), F.lit(0.0))))


def _summary_columns(total: Column, count: Column) -> list[Column]:
    total = F.coalesce(total, F.lit(0.0))
    return [total.alias("total_amount"), count.cast("int").alias("order_count"),
            (total / count).alias("avg_order_value")]


def _customer_summary(df: DataFrame) -> DataFrame:
    agg = df.groupBy("customer_id").agg(F.sum("_completed").alias("_t"),
                                        F.count(F.lit(1)).alias("_n"))
    return agg.select("customer_id", *_summary_columns(F.col("_t"), F.col("_n")))


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: completed revenue, count of all orders, and revenue per order."""
    return _customer_summary(_customer_orders(spark, base_dir))


def customer_summary_lookup(spark: SparkSession, base_dir: str,
                            customer_id: str = LOOKUP_CUSTOMER) -> DataFrame:
    """Point query on the customer summary: one customer's row, or nothing."""
    return _customer_summary(_customer_orders(spark, base_dir, customer_id)).filter(
        F.col("customer_id") == customer_id)


def customer_summary_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer summary after every order record, in arrival order."""
    df = _customer_orders(spark, base_dir, collapse=False)
    running = running_aggregates(df, ["customer_id"], "seq", [
        RunningAgg("_t", "sum", F.col("_completed")),
        RunningAgg("_n", "count", F.lit(1)),
    ], collapse_copies=True)
    return running.select("seq", "customer_id", *_summary_columns(F.col("_t"), F.col("_n")))


def _order_table(spark: SparkSession, base_dir: str) -> DataFrame:
    # Latest by seq: copies cannot change it, so no copy pass is needed.
    df = load_columns(spark, base_dir, "order_events", ORDER_COLUMNS)
    df = df.filter(F.col("record_key").isNotNull()).withColumnRenamed("record_key", "order_key")
    return latest_per_key(df, ["order_key"], ["seq"], ["record_ts", "customer_id", "amount", "status"])


def _receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful current payments per order id: their number and the money they brought."""
    df = load_columns(spark, base_dir, "payment_events", PAYMENT_COLUMNS, where=F.col("payment_id").isNotNull())
    current = latest_per_key(df, ["payment_id"], ["seq"], ["order_id", "amount", "status"])
    paid = current.filter((F.col("status") == "SUCCESS") & F.col("order_id").isNotNull())
    return paid.groupBy(F.col("order_id").alias("paid_order")).agg(
        F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("received"))


def order_settlement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current order's amount against the money received for it, and money without an order."""
    joined = _order_table(spark, base_dir).join(
        _receipts(spark, base_dir), F.col("order_key") == F.col("paid_order"), "full")
    received = F.coalesce("received", F.lit(0.0))
    outcome = (F.when(F.col("order_key").isNull(), "NO_ORDER")
               .when(F.col("receipts").isNull(), "UNPAID")
               .when(F.col("amount").isNull(), "NO_AMOUNT")
               .when(F.abs(received - F.col("amount")) < HALF_A_CENT, "SETTLED")
               .when(received < F.col("amount"), "UNDERPAID").otherwise("OVERPAID"))
    return joined.select(
        F.coalesce("order_key", "paid_order").alias("order_key"), "customer_id", F.col("status").alias("order_status"),
        F.col("amount").alias("due"), F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        received.alias("received"), outcome.alias("outcome"))


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per customer: current orders, their value, money received and unpaid orders.

    Payments are summed per order first, so an order with several payments counts once.
    """
    joined = _order_table(spark, base_dir).join(
        _receipts(spark, base_dir), F.col("order_key") == F.col("paid_order"), "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return joined.groupBy(F.coalesce("customer_id", F.lit(UNKNOWN_CUSTOMER)).alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"), total("amount").alias("order_amount"), total("received").alias("paid_amount"),
        F.count(F.when(F.col("receipts").isNull(), 1)).alias("unpaid_orders"), F.max("record_ts").alias("last_order_at"))


def order_payment_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order table left-joined to the current payment-by-order table."""
    o = _order_table(spark, base_dir)
    p = latest_per_key(valid_payments(spark, base_dir, collapse=False), ["payment_order_id"],
                       ["payment_seq"], ["payment_id", "payment_status"])
    joined = o.join(p, F.col("order_key") == F.col("payment_order_id"), "left")
    return joined.select("order_key", F.col("status").alias("order_status"),
                         F.col("amount").alias("order_amount"), "payment_id", "payment_status")


def payment_order_fk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current payment table joined to the current order table through the order id."""
    df = load_columns(spark, base_dir, "payment_events", PAYMENT_COLUMNS,
                      where=F.col("payment_id").isNotNull())
    payments = latest_per_key(df, ["payment_id"], ["seq"], ["order_id", "status", "method"])
    o = _order_table(spark, base_dir)
    joined = payments.join(o, F.col("order_id") == F.col("order_key"), "inner")
    return joined.select("payment_id", "order_id", payments["status"].alias("payment_status"),
                         "method", o["status"].alias("order_status"), "customer_id")


def payment_attempts_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order id: attempts by outcome, first/last attempt time and the last outcome."""
    p = valid_payments(spark, base_dir)
    status = F.col("payment_status")
    return p.groupBy(F.col("payment_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == "SUCCESS", 1)).alias("succeeded"),
        F.count(F.when(status == "FAILED", 1)).alias("failed"),
        F.count(F.when(~F.coalesce(status.isin("SUCCESS", "FAILED"), F.lit(False)), 1)).alias("other"),
        F.min("payment_ts").alias("first_attempt_at"),
        F.max("payment_ts").alias("last_attempt_at"),
        F.max_by(status, F.struct("payment_ts", "payment_seq")).alias("last_status"))


def write_payment_quarantine(spark: SparkSession, base_dir: str, valid_dir: str,
                             dead_letter_dir: str) -> dict:
    """Write valid payments (re-keyed) and rejected ones with their reason; count per reason."""
    rows = payment_validation_quarantine(spark, base_dir)
    rows.filter("valid").write.mode("append").parquet(valid_dir)
    write_dead_letters(rows.filter(~F.col("valid")), dead_letter_dir)
    return {r["reason"]: r["count"] for r in rows.groupBy("reason").count().collect()}


def write_order_payment_status(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the labelled orders to an output topic folder; report invalid payments dropped."""
    order_payment_status(spark, base_dir).write.mode("append").parquet(out_dir)
    rejected = payment_validation_quarantine(spark, base_dir).filter(~F.col("valid"))
    return {"invalid_payments": rejected.count()}


def payment_retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order id: how payment retries ended.

    Valid attempts in ``(record_ts, seq)`` order: attempts, failed attempts
    before the first success, seconds from the first attempt to the first
    success, and whether the order was ever paid.
    """
    p = valid_payments(spark, base_dir)
    success = F.col("payment_status") == "SUCCESS"
    first_success = F.min(F.when(success, F.struct("payment_ts", "payment_seq")))
    agg = p.groupBy(F.col("payment_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.struct("payment_ts", "payment_seq")).alias("_first"),
        first_success.alias("_paid"))
    failed_before = p.join(agg.select("order_id", "_paid"),
                           F.col("payment_order_id") == F.col("order_id")).filter(
        (F.col("payment_status") == "FAILED")
        & (F.col("_paid").isNull()
           | (F.struct("payment_ts", "payment_seq") < F.col("_paid"))))
    failures = failed_before.groupBy("order_id").agg(F.count(F.lit(1)).alias("failures_before_success"))
    seconds = (F.unix_micros("_paid.payment_ts") - F.unix_micros("_first.payment_ts")) / 1_000_000.0
    return (agg.join(failures, "order_id", "left")
            .select("order_id", "attempts",
                    F.coalesce("failures_before_success", F.lit(0)).cast("long")
                    .alias("failures_before_success"),
                    seconds.alias("seconds_to_success"),
                    F.col("_paid").isNotNull().alias("paid")))
