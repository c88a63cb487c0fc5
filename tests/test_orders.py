"""Orders left-joined to payments 0 to 10 minutes later, plus the table joins."""

from eventide.plans import orders
from topics import at, landing

T0 = 1_000_000  # order time in epoch seconds


def _order(seq, key, sec, status="PENDING", customer="c1", amount=10.0):
    return {"seq": seq, "record_key": key, "order_id": key, "customer_id": customer,
            "amount": amount, "status": status, "record_ts": at(sec)}


def _payment(seq, order_id, sec, status, pid=None):
    return {"seq": seq, "record_key": pid or f"p{seq}", "payment_id": pid or f"p{seq}",
            "order_id": order_id, "amount": 10.0, "status": status, "method": "CARD",
            "record_ts": at(sec)}


def _status(spark, payments, extra_orders=()):
    base = landing(spark, {"order_events": [_order(1, "A", T0), *extra_orders],
                           "payment_events": payments})
    return sorted((r["order_id"], r["payment_seq"], r["join_status"])
                  for r in orders.order_payment_status(spark, base).collect())


def test_success_within_window_is_paid(spark):
    assert _status(spark, [_payment(10, "A", T0 + 300, "SUCCESS")]) == [("A", 10, "PAYMENT_PAID")]


def test_failed_within_window(spark):
    assert _status(spark, [_payment(10, "A", T0 + 120, "FAILED")]) == [("A", 10, "PAYMENT_FAILED")]


def test_processing_is_pending_with_payment(spark):
    assert _status(spark, [_payment(10, "A", T0 + 60, "PROCESSING")]) == [("A", 10, "PENDING_PAYMENT")]


def test_no_payment_is_pending(spark):
    assert _status(spark, [_payment(10, "B", T0 + 60, "SUCCESS")]) == [("A", None, "PENDING_PAYMENT")]


def test_payment_after_window_is_not_matched(spark):
    assert _status(spark, [_payment(10, "A", T0 + 900, "SUCCESS")]) == [("A", None, "PENDING_PAYMENT")]


def test_payment_before_order_is_not_matched(spark):
    assert _status(spark, [_payment(10, "A", T0 - 300, "SUCCESS")]) == [("A", None, "PENDING_PAYMENT")]


def test_invalid_payment_is_ignored(spark):
    bad = _payment(11, None, T0 + 180, "SUCCESS")
    assert _status(spark, [_payment(10, "A", T0 + 120, "SUCCESS"), bad]) == [("A", 10, "PAYMENT_PAID")]


def test_two_orders_two_outcomes(spark):
    got = _status(spark, [_payment(10, "A", T0 + 60, "SUCCESS"), _payment(11, "B", T0 + 90, "FAILED")],
                  extra_orders=[_order(2, "B", T0 + 30)])
    assert got == [("A", 10, "PAYMENT_PAID"), ("B", 11, "PAYMENT_FAILED")]


def test_payment_at_exactly_ten_minutes_is_matched(spark):
    assert _status(spark, [_payment(10, "A", T0 + 600, "SUCCESS")]) == [("A", 10, "PAYMENT_PAID")]


def test_two_payments_for_one_order_give_two_rows(spark):
    got = _status(spark, [_payment(10, "A", T0 + 60, "FAILED"), _payment(11, "A", T0 + 120, "SUCCESS")])
    assert got == [("A", 10, "PAYMENT_FAILED"), ("A", 11, "PAYMENT_PAID")]


def test_first_match_and_orphans(spark):
    base = landing(spark, {
        "order_events": [_order(1, "A", T0), _order(2, "A", T0 + 50), _order(3, "B", T0)],
        "payment_events": [_payment(10, "A", T0 + 50, "SUCCESS"), _payment(11, "A", T0 + 5000, "FAILED"),
                           _payment(12, "C", T0, "SUCCESS"), _payment(13, "B", T0, "SUCCESS")],
    })
    first = {r["order_seq"]: (r["payment_seq"], r["status"])
             for r in orders.order_payment_first_match(spark, base).collect()}
    # Order 2 is stamped at the same time as payment 10, which is therefore not after it.
    assert first == {1: (10, "MATCHED"), 2: (11, "MATCHED"), 3: (None, "ABANDONED")}
    orphans = {r["payment_seq"]: r["reason"] for r in orders.orphan_payments(spark, base).collect()}
    assert orphans == {12: "unknown_order", 13: "precedes_order"}


def test_customer_summary_divides_by_all_orders(spark):
    base = landing(spark, {"order_events": [
        _order(1, "o1", 0, "COMPLETED", "c", 100.0), _order(2, "o2", 1, "PENDING", "c", 50.0),
        _order(3, "o3", 2, "COMPLETED", "c", 75.0), _order(4, "o4", 3, "COMPLETED", None, 150.0),
        _order(5, "o5", 4, "completed", "d", 20.0)]})
    rows = {r["customer_id"]: (r["total_amount"], r["order_count"], round(r["avg_order_value"], 5))
            for r in orders.customer_order_summary(spark, base).collect()}
    assert rows == {"c": (175.0, 3, 58.33333), "UNKNOWN": (150.0, 1, 150.0), "d": (0.0, 1, 0.0)}
    changelog = sorted((r["seq"], r["total_amount"], r["order_count"])
                       for r in orders.customer_summary_changelog(spark, base).collect())
    assert changelog[:3] == [(1, 100.0, 1), (2, 100.0, 2), (3, 175.0, 3)]
    lookup = orders.customer_summary_lookup(spark, base, "UNKNOWN").collect()
    assert [(r["customer_id"], r["order_count"]) for r in lookup] == [("UNKNOWN", 1)]
    assert orders.customer_summary_lookup(spark, base, "nobody").collect() == []


def test_quarantine_reasons(spark):
    null_payload = {"seq": 3, "record_key": "k3"}
    base = landing(spark, {"payment_events": [
        _payment(1, "A", 0, "SUCCESS"), _payment(2, None, 0, "SUCCESS"), null_payload]})
    rows = {r["seq"]: (r["new_key"], r["valid"], r["reason"])
            for r in orders.payment_validation_quarantine(spark, base).collect()}
    assert rows == {1: ("A", True, None), 2: (None, False, "missing_order_id"),
                    3: (None, False, "null_payload")}
