import datetime as dt

import pytest
from pyspark.sql import functions as F

from pathflow.functions.times import parse_event_time, time_form

CASES = [
    ("2024-10-31 10:00:00", dt.datetime(2024, 10, 31, 10)),
    ("2024-10-31T10:00:00", dt.datetime(2024, 10, 31, 10)),
    ("2024-10-31T13:00:00+03:00", dt.datetime(2024, 10, 31, 10)),
    ("2024-10-31 13:00:00+03:00", dt.datetime(2024, 10, 31, 10)),
    ("2024-10-31T05:30:00-04:30", dt.datetime(2024, 10, 31, 10)),
    ("2024-10-31T10:00:00Z", dt.datetime(2024, 10, 31, 10)),
    ("2024-10-31 10:00:00.987", dt.datetime(2024, 10, 31, 10, 0, 0, 987000)),
    ("2024-10-31T10:00:00.123456789", dt.datetime(2024, 10, 31, 10, 0, 0, 123456)),
    ("2024-10-31T13:00:00.5+03:00", dt.datetime(2024, 10, 31, 10, 0, 0, 500000)),
    ("2024-10-31", dt.datetime(2024, 10, 31)),
    ("31/10/2024 10:00:00", dt.datetime(2024, 10, 31, 10)),
    ("31.10.2024 10:00:00", dt.datetime(2024, 10, 31, 10)),
    ("20241031100000", dt.datetime(2024, 10, 31, 10)),
    ("1730368800", dt.datetime(2024, 10, 31, 10)),
    ("999999999", dt.datetime(2001, 9, 9, 1, 46, 39)),
    ("Thu, 31 Oct 2024 10:00:00 GMT", dt.datetime(2024, 10, 31, 10)),
    ("Fri, 1 Nov 2024 10:00:00 GMT", dt.datetime(2024, 11, 1, 10)),
    ("1970-01-01 00:06:32", dt.datetime(1970, 1, 1, 0, 6, 32)),
    # Rejected values, made up for the test.
    ("junk", None), ("", None), ("null", None), ("NaN", None), ("undefined", None),
    ("0000-00-00 00:00:00", None), ("31/31/2024 25:61:00", None), ("2024-02-30 10:00:00", None),
    ("2024-10-31 24:00:00", None), ("2024-10-31 10:60:00", None), ("2024-10-31 10:00:60", None),
    ("2024-10-31T10:00:00+19:00", None), ("31.10/2024 10:00:00", None), ("12345678", None),
    ("Wed, 31 Oct 2024 10:00:00 GMT", None), (" 2024-10-31 10:00:00", None),
    ("2024-10-31 10:00", None), (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parse_is_exact_and_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
        got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [e for _, e in CASES]


def test_time_forms(spark):
    values = ["2024-10-31 10:00:00", "2024-10-31T10:00:00", "2024-10-31T13:00:00+03:00",
              "2024-10-31 10:00:00.987", "2024-10-31", "31.10.2024 10:00:00", "31/10/2024 10:00:00",
              "20241031100000", "1730368800", "Thu, 31 Oct 2024 10:00:00 GMT", "junk", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(time_form("s")).collect()]
    assert got == ["iso_space", "iso_t", "iso_offset", "iso_fraction", "date_only", "dotted", "slashed",
                   "compact14", "unix_seconds", "rfc_gmt", "unreadable", "null"]


def test_events_clean_writes_clean_and_quarantine_in_one_table(spark, tmp_path):
    from pathflow.plans import jobs

    # Made-up export rows: valid times, an unreadable time, an impossible date, NULL keys, a repeat.
    rows = [(1, "d1", 1, "a", "2024-10-31 10:00:00"), (1, "d1", 1, "a", "2024-10-31 10:00:00"),
            (2, "d1", 1, "b", "not a time"), (3, "d2", 2, "c", "2024-02-30 10:00:00"),
            (4, None, 2, "c", "2024-10-31 10:00:00"), (5, "d2", None, "c", "1730369000"),
            (6, "d2", 2, None, "2024-10-31"), (7, "d3", 3, "Имя_x", "31.10.2024 10:00:00")]
    src = tmp_path / "in"
    spark.createDataFrame(rows, "event_id bigint, device_id string, session_id bigint, event_name string, "
                                "event_datetime string").write.parquet(str(src / "app_events.parquet"))
    out = tmp_path / "out"
    clean = jobs.events_clean(spark, str(src), out=str(out))
    assert clean.columns == ["event_id", "device_id", "session_id", "event_name", "event_time"]
    assert sorted(r.event_id for r in clean.collect()) == [1, 1, 7]
    stored = spark.read.parquet(str(out / "events"))
    quarantine = {r.event_id: r.reason for r in stored.where(F.col("outcome") == "quarantine").collect()}
    assert quarantine == {2: "event_datetime unreadable", 3: "event_datetime unreadable",
                          4: "device_id is null", 5: "session_id is null", 6: "event_name is null"}
    kept = stored.where(F.col("outcome") == "quarantine").where(F.col("event_id") == 2).first()
    assert (kept.device_id, kept.session_id, kept.event_name, kept.event_datetime) == ("d1", 1, "b", "not a time")


def test_text_after_a_time_and_long_fractions(spark):
    rows = [("2024-10-31 10:00:00\n",), ("1730368800\n",), ("2024-10-31T10:00:00.12345678901+03:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r[0], r[1]) for r in df.select(parse_event_time("t").cast("string"), time_form("t")).collect()]
    assert got == [(None, "unreadable"), (None, "unreadable"), ("2024-10-31 07:00:00.123456", "iso_offset")]
