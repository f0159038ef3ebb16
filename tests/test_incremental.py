"""Tables that are kept current in batches, also when a job stops midway."""

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from builders import clean_frame, raw_events
from pathflow.operators.sessionize import SESSION_COLUMNS, sessionize
from pathflow.plans import jobs
from pathflow.plans.daily import daily_edges
from pathflow.plans.reports import sessions_per_day
from pathflow.sources import clean as clean_module
from pathflow.sources.clean import clean_events
from pathflow.sources.sinks import OPEN_FILES
from pathflow.sources.versions import VersionedTable
from pathflow.streaming import incremental, jobs as upkeep_jobs
from pathflow.streaming.incremental import SessionsTable, merge_batch, sessions_table


def content(df):
    return sorted(map(tuple, df.collect()))


def test_slices_are_replaced_and_former_readers_keep_theirs(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    schema = "day date, n int"
    days = [dt.date(2024, 10, d) for d in (1, 2, 3)]
    assert not table.exists and table.notes == set()
    table.replace(spark.createDataFrame([], schema), [], note="empty")
    assert table.exists and table.read().schema.simpleString() == "struct<day:date,n:int>" and table.read().count() == 0
    table.replace(spark.createDataFrame([(d, i) for i, d in enumerate(days)], schema), days, note="first")
    before = table.read()
    table.replace(spark.createDataFrame([(days[1], 9)], schema), days[1:])
    assert content(table.read()) == [(days[0], 0), (days[1], 9)] and content(table.read([days[1]])) == [(days[1], 9)]
    assert content(before) == [(d, i) for i, d in enumerate(days)]
    again = VersionedTable(spark, str(tmp_path), "day")
    assert content(again.read()) == content(table.read()) and again.notes == {"empty", "first"}


@pytest.mark.parametrize("stopped_in", ["replace", "_switch"])
def test_a_stopped_merge_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stopped_in):
    """Invented rows; the second batch adds rows to old journeys and stops once."""
    rng = random.Random(1)
    rows = [(i, f"d{i % 5}", i % 2, rng.choice("abc"), f"2024-10-{rng.randint(1, 28):02} {rng.randint(0, 23):02}:00:00") for i in range(200)]
    clean, table = clean_frame(spark, rows), str(tmp_path)
    merge_batch(spark, table, clean.where("event_id % 3 > 0"), "1", buckets=4)
    before = content(sessions_table(spark, table).read().select(*SESSION_COLUMNS))

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, stopped_in, stop)
        with pytest.raises(InterruptedError):
            merge_batch(spark, table, clean.where("event_id % 3 = 0"), "2", buckets=4)
    assert content(sessions_table(spark, table).read().select(*SESSION_COLUMNS)) == before
    assert sessions_table(spark, table).notes == {"1"}
    want = content(sessionize(clean).select(*SESSION_COLUMNS))
    for _ in range(2):  # a batch may also come twice
        dates = merge_batch(spark, table, clean.where("event_id % 3 = 0"), "2", buckets=4)
        assert content(sessions_table(spark, table).read().select(*SESSION_COLUMNS)) == want and dates
    assert merge_batch(spark, table, clean.limit(0), "3", buckets=4) == []
    assert sessions_table(spark, table).notes == {"1", "2", "3"}


def test_an_export_without_rows_gives_an_empty_table(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/app_events.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/app_events.parquet")
    found = jobs.sessions_merge_increment(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert found.columns == SESSION_COLUMNS and found.count() == 0


def test_a_merge_writes_only_the_journeys_it_touches(spark, tmp_path):
    """Invented rows: 50 journeys, of which a late row touches one and begins another."""
    rows = [(i, f"d{i % 50}", 1, "a", f"2024-10-{i // 50 + 1:02} 08:00:00") for i in range(500)]
    late = [(900, "d7", 1, "b", "2024-10-03 07:00:00"), (901, "new", 1, "b", "2024-10-03 07:00:00")]
    table = str(tmp_path)
    merge_batch(spark, table, clean_frame(spark, rows), "1", buckets=1)
    merge_batch(spark, table, clean_frame(spark, late), "2", buckets=1)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{table}/data").count() == 500 + 11 + 1
    want = content(sessionize(clean_frame(spark, rows + late)).select(*SESSION_COLUMNS))
    assert content(sessions_table(spark, table).read().select(*SESSION_COLUMNS)) == want


def test_late_rows_are_read_and_dealt_to_their_days_once(spark, sf001, tmp_path, monkeypatch):
    spark.read.parquet(f"{sf001}/app_events.parquet").where("received_at >= '2024-11-13' and received_at < '2024-11-18'").write.parquet(
        f"{tmp_path}/app_events.parquet")
    sources, merged, merge = set(), [], incremental.merge_batch

    def noted(spark, table, batch, batch_id):
        sources.update(batch.inputFiles())
        merged.append(batch_id)
        return merge(spark, table, batch, batch_id)

    monkeypatch.setattr(incremental, "merge_batch", noted)
    for _ in range(2):  # merged batches are skipped
        found = jobs.sessions_merge_increment(spark, str(tmp_path), out=f"{tmp_path}/out")
        assert content(found) == content(jobs.sessions_table(spark, str(tmp_path)))
    assert merged == ["initial", "2024-11-15", "2024-11-16", "2024-11-17"] and not any("app_events" in f for f in sources)


def test_clean_and_quarantined_rows_are_written_without_sorting(spark, sf001, tmp_path, monkeypatch):
    """A task that may keep files of all outcomes open needn't hold its rows; later writes are as before."""
    save, seen, before = DataFrameWriter.save, [], spark.conf.get(OPEN_FILES)

    def noted(self, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return save(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    assert jobs.events_clean(spark, sf001, out=str(tmp_path)).count() > 0
    assert len(spark.read.parquet(f"{tmp_path}/events").select("outcome").distinct().collect()) == 2
    assert len(seen) == 1 and seen[0] > 2 and spark.conf.get(OPEN_FILES) == before


def test_daily_reports_follow_late_rows_without_reading_other_journeys(spark, tmp_path, monkeypatch):
    """Invented rows, dealt to three batches; the second one stops before its reports and comes again, twice."""
    rng = random.Random(2)
    rows = [(i, f"d{rng.randint(0, 9)}", rng.randint(0, 2), rng.choice("abc"), f"2024-10-{rng.randint(1, 9):02} {rng.randint(0, 23):02}:00:00")
            for i in range(240)]
    raw = raw_events(spark, rows).cache()
    upkeep = upkeep_jobs.EventUpkeep(str(tmp_path), ["edges_daily", "sessions_per_day"], buckets=4)
    upkeep(raw.where("event_id < 150"), 0)

    def refuse(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(SessionsTable, "read", refuse)
    with monkeypatch.context() as patched:
        patched.setattr(upkeep_jobs, "refresh_daily", refuse)
        with pytest.raises(InterruptedError):
            upkeep(raw.where("event_id between 150 and 170"), 1)
    for number, until in ((1, 171), (1, 171), (2, 240)):
        upkeep(raw.where(F.col("event_id").between(150 if number == 1 else 171, until - 1)), number)
        sessions = sessionize(clean_events(raw.where(F.col("event_id") < until)))
        for name, build in (("edges_daily", daily_edges), ("sessions_per_day", sessions_per_day)):
            want = build(sessions)
            assert content(upkeep_jobs.read_output(spark, str(tmp_path), name).select(*want.columns)) == content(want)


def test_event_dates_need_no_sessions(spark, tmp_path):
    """Invented rows; the last batch is late and brings one new date."""
    upkeep = upkeep_jobs.EventUpkeep(str(tmp_path), ["event_dates"])
    for number, days in enumerate([(3, 4, 4), (4, 5), (), (5, 1)]):
        upkeep(raw_events(spark, [(d, "d", 1, "a", f"2024-10-{d:02} 08:00:00") for d in days]), number)
    assert content(upkeep_jobs.read_output(spark, str(tmp_path), "event_dates")) == [(dt.date(2024, 10, d),) for d in (1, 3, 4, 5)]
    assert not sessions_table(spark, f"{tmp_path}/sessions").exists


@pytest.mark.parametrize("rows_a_task", [500_000, 100])
def test_deliveries_are_dealt_before_they_are_sorted(spark, monkeypatch, rows_a_task):
    """Invented rows, of which a third have one id; with few rows a task, that id is dealt to many."""
    monkeypatch.setattr(clean_module, "ROWS_A_TASK", rows_a_task)
    raw = spark.range(1200).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("event_id"), F.lit("d").alias("device_id"),
        F.col("id").alias("session_id"), *[F.lit(None).cast("string").alias(c) for c in ("event_name", "event_datetime", "event_json", "os_name", "app_version_name")],
        F.timestamp_seconds(5000 - F.col("id") % 1000).alias("received_at"))
    found = clean_module.dedup_events(raw)
    want = {}
    for r in raw.collect():
        want[r.event_id] = min(want.get(r.event_id, (r.received_at, r.session_id)), (r.received_at, r.session_id))
    assert {r.event_id: (r.received_at, r.session_id) for r in found.collect()} == want and found.count() == len(want)
    before_shuffle = found._jdf.queryExecution().sparkPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_daily_activity_keeps_hours_not_events(spark, tmp_path):
    """Invented rows, 20 in each hour.  The sessions were kept before the activity was asked for."""
    rows = [(i, f"d{i % 2}", 1, "a", f"2024-10-{i // 40 + 1:02} 08:{i % 40:02}:00") for i in range(160)]
    raw = raw_events(spark, rows).cache()
    upkeep_jobs.EventUpkeep(str(tmp_path), ["sessions"], buckets=4)(raw.where("event_id < 60"), 0)
    upkeep = upkeep_jobs.EventUpkeep(str(tmp_path), ["sessions_per_day"], buckets=4)
    upkeep(raw.where("event_id >= 60"), 1)
    want = sessions_per_day(sessionize(clean_events(raw)))
    assert content(upkeep_jobs.read_output(spark, str(tmp_path), "sessions_per_day").select(*want.columns)) == content(want)
    assert sessions_table(spark, f"{tmp_path}/journey_hours").read().count() == 10  # two journeys in four hours, one of which is in both batches
