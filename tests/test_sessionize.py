"""The range-scan sessionizer against a direct per-journey computation."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import clean_frame
from pathflow.operators.sessionize import sessionize
from pathflow.sources.clean import clean_events
from pathflow.sources.tables import read_events


def brute_force(pdf: pd.DataFrame, gap_hours: int) -> pd.DataFrame:
    """Number, gap and session every journey with plain Python loops."""
    out = []
    pdf = pdf.sort_values(["device_id", "session_id", "event_time", "event_id", "event_name"])
    for _, g in pdf.groupby(["device_id", "session_id"], sort=False):
        prev_hour, session, seq = None, 0, 0
        for step, r in enumerate(g.itertuples(index=False), start=1):
            t = r.event_time
            hour = (t.date() - dt.date(1970, 1, 1)).days * 24 + t.hour
            gap = 0 if prev_hour is None else hour - prev_hour
            if step == 1 or gap > gap_hours:
                session += 1
                seq = 0
            seq += 1
            out.append((r.device_id, r.session_id, step, r.event_id, r.event_name, gap, session, seq))
            prev_hour = hour
    return pd.DataFrame(out, columns=["device_id", "session_id", "step", "event_id", "event_name",
                                      "gap", "session", "seq"])


def as_rows(df):
    return sorted(map(tuple, df[["device_id", "session_id", "step", "event_id", "event_name", "gap",
                                 "session", "seq"]].astype(object).values.tolist()))


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_matches_brute_force_on_sample(spark, sf001, parts):
    clean = clean_events(read_events(spark, sf001))
    got = sessionize(clean, 12, num_partitions=parts).toPandas()
    want = brute_force(clean.toPandas(), 12)
    assert as_rows(got) == as_rows(want)


def test_hot_journey_split_across_many_partitions(spark):
    rnd = random.Random(7)
    t = dt.datetime(2024, 10, 1)
    rows = []
    # One automated device with a single very long journey, with ties and long gaps.
    for i in range(4000):
        t += dt.timedelta(minutes=rnd.choice([0, 0, 1, 5, 30, 60 * 13, 60 * 25]))
        rows.append((i % 50, "hot", 1, rnd.choice(["a", "b", "c"]), t.isoformat(sep=" ")))
    rows += [(10_000 + i, f"d{i % 9}", i % 3, "x", (t - dt.timedelta(hours=i)).isoformat(sep=" "))
             for i in range(300)]
    clean = clean_frame(spark, rows)
    for parts in (3, 40, 200):
        for gap in (0, 12):
            got = sessionize(clean, gap, num_partitions=parts).toPandas()
            want = brute_force(clean.toPandas(), gap)
            assert as_rows(got) == as_rows(want), (parts, gap)


@pytest.mark.parametrize("parts", [1, 5, 90])
@pytest.mark.parametrize("gap", [0, 12, 40])
def test_rows_know_the_dates_of_their_session(spark, monkeypatch, parts, gap):
    """Invented rows: one journey spans many partitions, and batches are small."""
    rnd, t = random.Random(gap), dt.datetime(1969, 12, 20)
    rows = []
    for i in range(700):
        t += dt.timedelta(hours=rnd.choice([0, 0, 1, 7, 11, 30, 50]))
        rows.append((i, "hot" if i % 9 else f"d{i % 4}", 1, "x", t.isoformat(sep=" ")))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        found = sessionize(clean_frame(spark, rows), gap, num_partitions=parts).toPandas()
    finally:
        spark.conf.set(size, before)
    for _, session in found.sort_values("step").groupby(["device_id", "session_id", "session"]):
        dates = session["event_date"].tolist()
        assert session["started_on"].tolist() == dates[:1] * len(dates)
        assert session["previous_on"].tolist() == [None, *dates[:-1]]
        assert session["next_on"].tolist() == [*dates[1:], None]


def test_extra_thresholds_in_one_pass(spark, sf001):
    clean = clean_events(read_events(spark, sf001))
    multi = sessionize(clean, 12, extra_thresholds=[1, 48], num_partitions=16)
    for h in (1, 48):
        single = sessionize(clean, h, num_partitions=5).select(
            "device_id", "session_id", "step", F.col("session").alias("s"))
        joined = multi.join(single, ["device_id", "session_id", "step"])
        assert joined.where(F.col(f"session_{h}") != F.col("s")).count() == 0
        assert joined.count() == clean.count()


def test_gap_counts_hour_boundaries(spark):
    rows = [(1, "a", 1, "x", "2024-10-31 00:00:00"), (2, "a", 1, "y", "2024-10-31 12:59:00"),
            (3, "b", 1, "x", "2024-10-31 00:59:00"), (4, "b", 1, "y", "2024-10-31 13:00:00")]
    got = {(r.device_id, r.step): (r.gap, r.session)
           for r in sessionize(clean_frame(spark, rows), 12).collect()}
    assert got[("a", 2)] == (12, 1)
    assert got[("b", 2)] == (13, 2)


def test_wall_clock_gap_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, "a", 1, "x", "2024-03-10 02:30:00"), (2, "a", 1, "y", "2024-03-10 15:00:00")]
        got = sorted((r.step, r.gap) for r in sessionize(clean_frame(spark, rows), 12).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(1, 0), (2, 13)]


def test_keys_do_not_collide_and_ties_are_ordered(spark):
    rows = [(1, "a_b", 1, "x", "2024-10-31 10:00:00"), (2, "a", 1, "x", "2024-10-31 10:00:00"),
            (5, "t", 1, "b", "2024-10-31 10:00:00"), (4, "t", 1, "z", "2024-10-31 10:00:00"),
            (4, "t", 1, "a", "2024-10-31 10:00:00"), (7, "t", 1, "q", "2024-10-31 10:00:00"),
            (7, "t", 1, "q", "2024-10-31 10:00:00"), (9, "t", 2, "q", "2024-10-31 10:01:00")]
    got = sessionize(clean_frame(spark, rows), 12).collect()
    journeys = {(r.device_id, r.session_id) for r in got}
    assert journeys == {("a_b", 1), ("a", 1), ("t", 1), ("t", 2)}
    t1 = sorted((r.step, r.event_id, r.event_name) for r in got if r.device_id == "t" and r.session_id == 1)
    assert t1 == [(1, 4, "a"), (2, 4, "z"), (3, 5, "b"), (4, 7, "q"), (5, 7, "q")]


def test_times_of_any_year(spark):
    rows = [(1, "a", 1, "x", "1600-01-01 00:00:00"), (2, "a", 1, "y", "2024-10-31 10:00:00"),
            (3, "a", 1, "z", "9999-12-31 23:59:59")]
    got = sessionize(clean_frame(spark, rows), 12).select(
        "step", "session", F.col("event_time").cast("string"), F.col("event_date").cast("string")).collect()
    assert sorted(map(tuple, got)) == [(i + 1, i + 1, r[4], r[4][:10]) for i, r in enumerate(rows)]


def test_ends_of_partitions_are_read_without_a_sort(spark):
    rows = [(i, f"d{i % 3}", 1, "x", f"2024-10-31 10:{i:02}:00") for i in range(60)]
    plan = sessionize(clean_frame(spark, rows), 12)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "hashpartitioning" not in plan
