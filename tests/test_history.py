"""Reports over versions of profiles and history, and over recurring sequences, against direct computations."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import clean_frame
from pathflow.functions.periods import Period
from pathflow.operators.as_of import latest_version
from pathflow.operators.sessionize import sessionize
from pathflow.plans import jobs, run_charts, subpaths
from pathflow.plans.daily import daily_edges, restated_edges
from pathflow.plans.flows import FlowSettings, needed_times, path_flows
from pathflow.plans.reports import session_skew, sessions_with_profile
from pathflow.sources.clean import clean_events, dedup_events


def moment(n):
    return dt.datetime(2024, 10, 1) + dt.timedelta(minutes=n)


def test_latest_version_of_keys_that_fill_many_partitions(spark):
    """Invented rows: one key holds most rows, and another most versions."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["changing", "other", "unknown", "later"]
    rows = [(rng.choice(keys), moment(rng.randrange(3000)), i) for i in range(3000)]
    versions = [("hot", moment(700), 1, None), ("other", moment(5), 2, "a"), ("later", moment(9000), 3, "b")]
    versions += [("changing", moment(t), t, str(t) if t % 3 else None) for t in range(0, 3000, 2)]
    made = spark.createDataFrame(rows, "key string, at timestamp_ntz, row int")
    found = latest_version(made, spark.createDataFrame(versions, "key string, at timestamp_ntz, nth int, name string"), "key", "at")
    assert found.columns == ["key", "at", "row", "version"]

    def want(key, at):
        return max((v[1:] for v in versions if v[0] == key and v[1] <= at), key=lambda v: v[0], default=None)

    got = {r["row"]: r["version"] and tuple(r["version"])[1:] for r in found.collect()}
    assert got == {row: want(key, at) for key, at, row in rows} and len(got) == 3000
    assert latest_version(made, spark.createDataFrame([], "key string, at timestamp_ntz"), "key", "at") \
        .where("version is null").count() == 3000
    assert latest_version(made.limit(0), made, "key", "at").count() == 0


def test_profiles_are_never_mixed_or_repeated(spark):
    events = clean_frame(spark, [(i, d, 1, "start", f"2024-10-{day} 10:00:00") for i, (d, day) in enumerate(
        [("a", 10), ("a", 20), ("a", 30), ("b", 10), ("c", 10)])])
    profiles = [("a", 15, "android", None), ("a", 15, "android", None), ("a", 25, None, "Oslo"), ("b", 11, "ios", "Rome"),
                ("b", 12, "ios", "Lyon")]
    devices = spark.createDataFrame([
        (d, dt.datetime(2024, 10, day, 12, tzinfo=dt.timezone.utc), os, "1", "2", None, city, None) for d, day, os, city in profiles],
        "device_id string, updated_at timestamp, os_name string, os_version string, app_version_name string, "
        "country_iso_code string, city string, tracker_name string")
    found = sessions_with_profile(sessionize(events), devices).select("device_id", "session", "os_name", "city", "backdated").collect()
    assert sorted(map(tuple, found)) == [("a", 1, "android", None, True), ("a", 2, "android", None, False),
                                         ("a", 3, None, "Oslo", False), ("b", 1, "ios", "Rome", True), ("c", 1, None, None, None)]


def subpaths_by_brute_force(paths, percent):
    found = Counter()
    for path in paths:
        found.update({tuple(path[i:j]) for i in range(len(path)) for j in range(i + 2, len(path) + 1)})
    return {p: n for p, n in found.items() if n >= 2 and 100 * n >= percent * len(paths)}


@pytest.mark.parametrize("percent", [1, 20])
def test_common_subpaths_equal_brute_force(spark, percent):
    """Invented sessions with repeated names, spelling variants, single events and one long shared path."""
    rng = random.Random(percent)
    paths = [[rng.choice(["view", "View", "view ", "é", "cart"]) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    paths += [["view"] * 7, ["view"] * 5, *[[f"page {i}" for i in range(14)]] * 13]
    rows = [(100 * i + j, f"d{i}", 1, name, f"2024-10-31 10:{j:02}:00") for i, path in enumerate(paths) for j, name in enumerate(path)]
    found = subpaths.common_subpaths(sessionize(clean_frame(spark, rows)), percent).collect()
    assert {tuple(r["path"]): r["sessions"] for r in found} == subpaths_by_brute_force(paths, percent)
    assert len(found) == len({tuple(r["path"]) for r in found}) and all(r["share"] == r["sessions"] / 75 for r in found)


def test_common_subpaths_of_nothing(spark):
    for rows in ([], [(1, "d", 1, "a", "2024-10-31 10:00:00")]):
        assert subpaths.common_subpaths(sessionize(clean_frame(spark, rows))).count() == 0


def test_common_subpaths_of_the_sample_equal_brute_force(spark, sf001):
    sessions = jobs.load_sessions(spark, sf001)
    paths = [[name for _, name in sorted(r[-1])] for r in sessions.groupBy("device_id", "session_id", "session").agg(
        F.collect_list(F.struct("step", "event_name"))).collect()]
    found = {tuple(r["path"]): r["sessions"] for r in jobs.common_subpaths(spark, sf001).collect()}
    longest = max(map(len, found))
    want = Counter()
    for path in paths:  # nothing longer can be common if nothing of one more name is
        want.update({tuple(path[i:i + n]) for n in range(2, longest + 2) for i in range(len(path) - n + 1)})
    assert found == {p: n for p, n in want.items() if n >= 2 and 100 * n >= len(paths)}


def test_restated_edges_of_late_rows(spark):
    """Made-up arrivals: one row came late and moves the ones after it; another was alone on its day."""
    rows = [(1, "d", 1, "a", "2024-10-31 10:00:00"), (2, "d", 1, "b", "2024-10-31 10:01:00"), (3, "d", 1, "c", "2024-10-31 10:02:00"),
            (4, "e", 1, "a", "2024-10-31 01:00:00"), (5, "e", 1, "mid", "2024-10-31 09:00:00"), (6, "e", 1, "c", "2024-10-31 17:00:00"),
            (7, "f", 1, "a", "1970-01-01 00:00:00")]
    late = F.when(F.col("event_id").isin(2, 5, 7), "2024-11-02 00:00:00").otherwise("2024-11-01 23:59:59")
    clean = clean_frame(spark, rows).withColumn("received_at", late.cast("timestamp"))
    found = {(str(d), s, t): (p, f, diff) for d, s, t, p, f, diff in restated_edges(clean).collect()}
    day = "2024-10-31"
    assert found == {(day, "0_start", "1_a"): (2, 2, 0), (day, "1_a", "2_b"): (0, 1, 1), (day, "2_b", "3_c"): (0, 1, 1),
                     (day, "1_a", "2_c"): (1, 0, -1), (day, "1_a", "2_mid"): (0, 1, 1), (day, "2_mid", "3_c"): (0, 1, 1),
                     (day, "0_start", "1_c"): (1, 0, -1), ("1970-01-01", "0_start", "1_a"): (0, 1, 1)}
    final = {(str(r[0]), r[1], r[2]): r[3] for r in daily_edges(sessionize(clean)).collect()}
    assert final == {k: f for k, (_, f, _) in found.items() if f}


def test_skew_ranks_share_ties(spark):
    rows = [(i, d, s, "x", f"2024-10-{day} 10:00:00") for i, (d, s, day) in enumerate(
        [("a", 1, 10), ("a", 1, 10), ("a", 1, 20), ("b", 1, 10), ("b", 1, 10), ("b", 1, 10), ("a", 2, 10), ("c", 1, 10)])]
    found = session_skew(sessionize(clean_frame(spark, rows))).collect()
    assert sorted(map(tuple, found)) == [(1, "a", 1, 3, 2, 2, 0.375, 0.75), (1, "b", 1, 3, 1, 3, 0.375, 0.75),
                                         (3, "a", 2, 1, 1, 1, 0.125, 1.0), (3, "c", 1, 1, 1, 1, 0.125, 1.0)]
    assert session_skew(sessionize(clean_frame(spark, []))).count() == 0


@pytest.mark.parametrize("lower,upper,gap", [("2024-10-31", "2024-10-31", 12), ("2024-10-20", "2024-10-24", 30), ("2024-10-31", "2024-11-01", 12)])
@pytest.mark.parametrize("mode", ["delete", "keep_entire", "generate_ALL"])
def test_needed_times_decide_a_report(spark, sf001, mode, lower, upper, gap):
    settings, clean = FlowSettings(lower=lower, upper=upper, mode=mode), jobs.load_clean(spark, sf001)
    start, end = needed_times(settings, gap)
    near = clean.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    found, want = (sorted(map(tuple, path_flows(sessionize(rows, gap), settings).collect())) for rows in (near, clean))
    assert found == want and bool(want) != Period(lower, upper).is_empty
    assert needed_times(FlowSettings(mode="keep"), gap) is None


def test_run_charts_equal_single_reports_on_deduplicated_rows(spark, data_dir, tmp_path):
    base = f"{data_dir}/odd"
    found = jobs.report_run_charts(spark, base, out=str(tmp_path))
    assert found.columns == ["run_id", "source_id", "target_id", "source", "target", "cnt"]
    got = {}
    for r in found.collect():
        got.setdefault(r["run_id"], {})[r["source"], r["target"]] = r["cnt"]
    clean = clean_events(dedup_events(spark.read.parquet(f"{base}/app_events.parquet"))).checkpoint()
    valid, _ = jobs.run_settings(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("report_runs", "funnel_stages")))
    for run in valid:
        want = Counter()
        for source, target, cnt in path_flows(sessionize(clean, run["gap"]), run["settings"]).collect():
            want[source, target] += cnt
        assert got.get(run["run_id"], {}) == want, run
    nodes = spark.read.parquet(f"{tmp_path}/run_charts/nodes").orderBy("run_id", "step", "name").collect()
    count = Counter()
    for node in nodes:
        assert node["node_id"] == count[node["run_id"]]
        count[node["run_id"]] += 1
    labels = {(n["run_id"], n["node_id"]): n["label"] for n in nodes}
    assert all(labels[r["run_id"], r["source_id"]] == r["source"] and labels[r["run_id"], r["target_id"]] == r["target"]
               for r in found.collect())
    assert spark.read.parquet(f"{tmp_path}/run_charts/rejected").count() == 3


def test_a_funnel_may_repeat_a_name(spark):
    rows = [(1, "d", 1, "x", "2024-10-31 10:00:00"), (2, "e", 1, "out", "2024-10-31 10:00:00")]
    settings = FlowSettings(mode="generate_ALL", funnel=("s", "x", "y", "x", "z"), depth=4, end_of_path=True)
    valid = [{"run_id": 7, "gap": 12, "settings": settings}]
    found = run_charts.run_edges(sessionize(clean_frame(spark, rows)), valid).where("source not like '%end_of_path'").collect()
    assert sorted(map(tuple, found)) == [(7, "0_start", "1_out", 1), (7, "0_start", "1_x", 1), (7, "1_out", "2_end_of_path", 1),
                                         (7, "1_x", "2_y", 1), (7, "2_y", "3_x", 1), (7, "3_x", "4_z", 1)]


def test_journeys_beside_a_period_are_cut_by_the_asked_thresholds_only(spark):
    """Invented rows: journey d is asked for by one threshold, e by two, f by none."""
    rows = [(i, d, 1, "x", f"2024-10-{day} 10:00:00") for i, (d, day) in enumerate([(d, day) for d in "def" for day in (10, 11, 12)])]
    asked = spark.createDataFrame([("d", 1, 30), ("e", 1, 12), ("e", 1, 30), ("e", 1, 30)], "device_id string, session_id bigint, gap_hours bigint")
    found = run_charts.rows_beside(sessionize(clean_frame(spark, rows), 12, extra_thresholds=[30, 48]), [12, 30, 48], asked)
    got = sorted((r.device_id, r.gap_hours, r.step, r.session) for r in found.collect())
    assert got == [(d, gap, step, step if gap == 12 else 1) for d, gap in (("d", 30), ("e", 12), ("e", 30)) for step in (1, 2, 3)]


def test_plan_does_not_grow_with_the_runs(spark):
    sessions = sessionize(clean_frame(spark, [(1, "d", 1, "x", "2024-10-31 10:00:00")]))

    def size(n):
        valid = [{"run_id": i, "gap": 12, "settings": FlowSettings(mode=["keep", "generate"][i % 2], depth=1 + i)} for i in range(n)]
        return run_charts.run_edges(sessions, valid)._jdf.queryExecution().optimizedPlan().treeString().count("LogicalRDD")

    assert size(2) == size(40)
