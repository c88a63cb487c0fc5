"""Heartbeat event time, closed minutes and fever alerts."""

import datetime as dt

from eventide.plans import vitals
from topics import landing

DAY = dt.datetime(2020, 11, 23, tzinfo=dt.timezone.utc)


def _iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def _sample_pulses():
    start = DAY.replace(hour=9, minute=2)
    times = [start + dt.timedelta(milliseconds=500 * i) for i in range(120)]
    minute3 = DAY.replace(hour=9, minute=3)
    times += [minute3 + dt.timedelta(seconds=s) for s in (0, 0.5, 1.5, 2.5, 3.5, 4.5, 5.5, 16.5)]
    return [{"patient_id": "1", "timestamp": _iso(t), "record_ts": t} for t in times]


def test_sample_alert(spark):
    temp_time = DAY.replace(hour=9, minute=3, second=6, microsecond=500_000)
    base = landing(spark, {
        "pulse_events": _sample_pulses(),
        "body_temps": [{"patient_id": "1", "timestamp": _iso(temp_time), "temperature": 101.2,
                        "unit": "F", "record_ts": temp_time}],
    })
    minutes = vitals.heart_rate_per_minute(spark, base).collect()
    # The 09:03 window is still open when the data ends.
    assert [(r["window_start"].minute, r["heart_rate"]) for r in minutes] == [(2, 120)]
    alerts = vitals.vitals_alerts(spark, base).collect()
    assert [(r["patient_id"], r["heart_rate"], r["temperature"]) for r in alerts] == [("1", 120, 101.2)]
    daily = vitals.patient_daily_vitals(spark, base).collect()
    assert [(r["minutes"], r["readings"], r["alerts"]) for r in daily] == [(1, 1, 1)]


def test_event_time_falls_back_to_partition_stream_time(spark):
    rows = [
        {"seq": 1, "patient_id": "a", "timestamp": "2026-03-02T10:00:05Z", "src_partition": 0},
        {"seq": 2, "patient_id": "a", "timestamp": "2026-13-02T10:00:00Z", "src_partition": 0},
        {"seq": 3, "patient_id": "b", "timestamp": None, "src_partition": 1},
        {"seq": 4, "patient_id": None, "timestamp": "2026-03-02T10:00:01.5Z", "src_partition": 1},
        {"seq": 5, "patient_id": "b", "timestamp": "NaN", "src_partition": 1},
        {"seq": 6, "patient_id": "a", "timestamp": "2026-03-02T10:00:03.123456Z", "src_partition": 0},
    ]
    base = landing(spark, {"pulse_events": rows})
    got = {r["seq"]: (r["event_time"].strftime("%S.%f"), r["time_source"])
           for r in vitals.pulse_event_time(spark, base).collect()}
    assert got == {1: ("05.000000", "payload"), 2: ("05.000000", "stream_time"),
                   4: ("01.500000", "payload"), 5: ("01.500000", "stream_time"),
                   6: ("03.123000", "payload")}


def test_late_beats_are_dropped_per_partition_stream_time(spark):
    base_t = DAY.replace(hour=10)
    pulses = [(0, "p"), (80, "q"), (30, "p"), (100, "p")]
    rows = [{"patient_id": who, "timestamp": _iso(base_t + dt.timedelta(seconds=s))} for s, who in pulses]
    base = landing(spark, {"pulse_events": rows})
    minutes = {(r["patient_id"], r["window_start"].minute): r["heart_rate"]
               for r in vitals.heart_rate_per_minute(spark, base).collect()}
    # The beat at 30 s arrives after stream time 80 s >= 60 + 15 s: too late. The
    # second minute is still open at the final stream time of 100 s.
    assert minutes == {("p", 0): 1}
    report = vitals.pulse_lateness_report(spark, base).collect()
    assert sum(r["late_dropped"] for r in report) == 1


def test_heartbeats_without_a_time_are_counted(spark):
    base = landing(spark, {"pulse_events": [
        {"patient_id": "1", "timestamp": "soon"}, {"patient_id": "1", "timestamp": _iso(DAY)},
        {"patient_id": "1", "timestamp": None}]})
    out = f"{base}/timed"
    assert vitals.write_event_times(spark, base, out) == {"timed": 2, "untimed": 1}
    assert sorted(r["seq"] for r in spark.read.parquet(out).collect()) == [2, 3]


def test_a_minute_stays_open_until_every_partition_of_the_patient_has_passed_it(spark):
    beat = lambda second, partition, who="p": {
        "patient_id": who, "timestamp": _iso(DAY + dt.timedelta(seconds=second)), "src_partition": partition}
    rows = [beat(5, 0), beat(90, 0, "q"), beat(65, 1)]
    assert vitals.heart_rate_per_minute(spark, landing(spark, {"pulse_events": rows})).collect() == []
    closed = vitals.heart_rate_per_minute(spark, landing(spark, {"pulse_events": [*rows, beat(75, 1, "q")]})).collect()
    assert [(r["patient_id"], r["heart_rate"]) for r in closed] == [("p", 1)]
