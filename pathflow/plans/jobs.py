"""Ready-to-run jobs over an event export folder.

Each job takes a ``SparkSession`` and the folder holding the tables
(``app_events``, ``devices``, ``session_starts``, ``funnel_stages``,
``report_runs``; one Parquet file or folder each) and returns a DataFrame.
Jobs that publish tables write them under ``out``; by default a new folder
inside the shared checkpoint folder (``spark.checkpoint.dir``).  The returned
DataFrame reads back what was written, so callers get the stored result.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathflow.operators.edges import EDGE_COLUMNS, sort_edges
from pathflow.operators.graph import flow_links, flow_nodes
from pathflow.operators.policies import MODES, PATH_KEY, policy_rows
from pathflow.operators.sessionize import SESSION_COLUMNS, sessionize
from pathflow.plans import chains, funnels, reports, run_charts, subpaths, top_paths as tp
from pathflow.plans.daily import daily_edges, restated_edges
from pathflow.plans.flows import (FlowSettings, event_dates as list_event_dates, flow_transitions, needed_times,
                                  path_flows)
from pathflow.sources.clean import clean_events, clean_rows, dedup_events, tag_events, time_form_profile
from pathflow.sources.devices import current_devices
from pathflow.sources.sinks import checkpoint_dir, write_table
from pathflow.sources.tables import EVENT_COLUMNS, read_events, read_table

# The shipped report: one day, sessions that start in it, first ten steps, 12-hour gap.
SHIPPED = FlowSettings(lower="2024-10-31", upper="2024-10-31", mode="keep_entire", depth=10)
GAP_HOURS = 12
EDGE_SCHEMA = "source string, target string, cnt bigint"


# ---------------------------------------------------------------- helpers

def output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """``out/name``, or a fresh folder for ``name`` inside the shared checkpoint folder."""
    if out is None:
        out = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    return os.path.join(out, name)


def _store(df: DataFrame, spark: SparkSession, out: str | None, name: str,
           partition_by: list[str] | None = None, open_files: int = 0) -> DataFrame:
    path = output_folder(spark, out, name)
    write_table(df, path, partition_by=partition_by, open_files=open_files)
    # Folder names would otherwise decide the types of partition columns, and empty tables have none.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def load_clean(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    keep = list(keep or [])
    raw = read_events(spark, base, EVENT_COLUMNS + [c for c in keep if c not in EVENT_COLUMNS])
    return clean_events(raw, keep)


def load_sessions(spark: SparkSession, base: str, gap_hours: int = GAP_HOURS,
                  carry: list[str] | None = None, extra_thresholds=()) -> DataFrame:
    return sessionize(load_clean(spark, base, carry), gap_hours, extra_thresholds=extra_thresholds,
                      carry=carry or ())


def _flows(spark: SparkSession, base: str, settings: FlowSettings, out: str | None = None) -> DataFrame:
    edges = path_flows(load_sessions(spark, base, GAP_HOURS), settings)
    stored = _store(edges, spark, out, "edges")
    return sort_edges(stored)


# ---------------------------------------------------------------- flow reports

def flows_keep_entire(spark, base, out=None):
    """Shipped report: in-period rows of sessions that start in the period."""
    return _flows(spark, base, SHIPPED, out)


def flows_keep_entire_end(spark, base, out=None):
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "end_of_path": True}), out)


def flows_delete(spark, base, out=None):
    """Only rows dated inside the period, sessions cut on the full history."""
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "delete"}), out)


def flows_delete_end(spark, base, out=None):
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "delete",
                                               "end_of_path": True}), out)


def flows_keep(spark, base, out=None):
    """Whole sessions that touch the period, rows outside it included."""
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "keep"}), out)


def flows_keep_end(spark, base, out=None):
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "keep",
                                               "end_of_path": True}), out)


def flows_generate(spark, base, out=None):
    """In-period rows with out_of_range markers where the period cut a session."""
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "generate"}), out)


def flows_generate_end(spark, base, out=None):
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "generate",
                                               "end_of_path": True}), out)


def flows_generate_all(spark, base, out=None):
    """In-period rows, each session completed through the rest of the checkout funnel."""
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "generate_ALL"}), out)


def flows_generate_all_end(spark, base, out=None):
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "generate_ALL",
                                               "end_of_path": True}), out)


def flows_no_lanes(spark, base, out=None):
    """Observed transitions of the generate report with drop-offs, without synthetic lanes."""
    return _flows(spark, base, FlowSettings(**{**SHIPPED.__dict__, "mode": "generate",
                                               "end_of_path": True, "lanes": False}), out)


# ---------------------------------------------------------------- ingestion and tables

def events_clean(spark, base, out=None):
    """Validate raw events: write the clean table and the quarantine (with reasons).

    Both are partitions of one table written in a single pass, partitioned by
    ``outcome``: ``out/events/outcome=clean`` and ``out/events/outcome=quarantine``.
    Returns the clean rows read back.
    """
    raw = read_table(spark, base, "app_events")
    tagged = tag_events(raw)
    folder = output_folder(spark, out, "events")
    write_table(tagged, folder, partition_by=["outcome"], open_files=8)
    return clean_rows(spark.read.schema(tagged.schema).parquet(folder))


def sessions_table(spark, base, out=None):
    """Number journeys and cut them into sessions (12-hour gap); write the sessions table."""
    sessions = load_sessions(spark, base).select(*SESSION_COLUMNS)
    return _store(sessions, spark, out, "sessions")


def event_dates(spark, base):
    """Distinct dates of clean events, ascending."""
    return list_event_dates(load_clean(spark, base))


def events_dedup(spark, base, out=None):
    """One row per SDK event id: the delivery received first."""
    return _store(dedup_events(read_table(spark, base, "app_events")), spark, out, "events_dedup")


def devices_current(spark, base):
    """The latest profile version of every device."""
    return current_devices(read_table(spark, base, "devices"))


def time_format_profile(spark, base):
    """Raw event times counted by text form; forms that fail to parse count as unreadable."""
    return time_form_profile(read_table(spark, base, "app_events", ["event_datetime"]))


def flow_chart_tables(spark, base, out=None):
    """Node and link tables of the shipped report's diagram; writes edges, nodes and links."""
    folder = output_folder(spark, out, "chart")
    edges = _store(path_flows(load_sessions(spark, base), SHIPPED), spark, folder, "edges")
    nodes = _store(flow_nodes(edges), spark, folder, "nodes")
    _store(flow_links(edges, nodes), spark, folder, "links")
    return nodes.orderBy("node_id")


# ---------------------------------------------------------------- many reports in one job

def run_settings(runs: DataFrame, funnel_stages: DataFrame) -> tuple[list[dict], DataFrame]:
    """Split requested reports into valid settings and a rejects table ``run_id, reason``."""
    defs = funnels.funnel_definitions(funnel_stages)
    spark = runs.sparkSession
    valid, rejected = [], []
    for r in runs.collect():
        funnel_name = "checkout_default" if r["funnel_name"] is None else r["funnel_name"]
        reason = None
        if r["include_events"] not in MODES:
            reason = f"unknown mode {r['include_events']!r}"
        elif r["max_step_target"] is None or r["max_step_target"] < 1:
            reason = "max_step_target must be >= 1"
        elif r["session_time"] is None or r["session_time"] < 0:
            reason = "session_time must be >= 0"
        elif funnel_name not in defs:
            reason = f"unknown funnel {funnel_name!r}"
        if reason:
            rejected.append((r["run_id"], reason))
            continue
        valid.append({"run_id": r["run_id"], "gap": int(r["session_time"]), "settings": FlowSettings(
            lower=r["time_before"], upper=r["time_after"], mode=r["include_events"],
            depth=int(r["max_step_target"]), end_of_path=bool(r["end_of_path"]),
            funnel=tuple(s for _, s in defs[funnel_name]))})
    return valid, spark.createDataFrame(rejected, "run_id bigint, reason string")


def load_runs(spark: SparkSession, base: str, folder: str) -> list[dict]:
    """Settings of the valid requested reports; the others go to a rejects table."""
    valid, rejected = run_settings(read_table(spark, base, "report_runs"), read_table(spark, base, "funnel_stages"))
    _store(rejected, spark, folder, "rejected")
    return valid


def sessions_for_runs(clean: DataFrame, valid: list[dict]) -> DataFrame:
    """Sessions numbered for the threshold of every run in one pass."""
    gaps = run_charts.run_gaps(valid) or [GAP_HOURS]
    return sessionize(clean, gaps[0], extra_thresholds=gaps[1:])


def flows_from_run_table(spark, base, out=None):
    """Edge lists of every valid requested report; invalid requests go to a rejects table."""
    folder = output_folder(spark, out, "runs")
    valid = load_runs(spark, base, folder)
    edges = run_charts.run_edges(sessions_for_runs(load_clean(spark, base), valid), valid)
    edges = _store(edges, spark, folder, "edges", partition_by=["run_id"])
    return sort_edges(edges, by=["run_id"])


def report_run_charts(spark, base, out=None):
    """The whole reporting job: links of the flow charts of every valid requested report.

    Repeated deliveries count once.  Writes the clean events and the quarantine, the
    sessions that all reports share, rejected requests, nodes and links.
    """
    folder = output_folder(spark, out, "run_charts")
    tagged = _store(tag_events(dedup_events(read_table(spark, base, "app_events"))), spark, folder, "events",
                    partition_by=["outcome"], open_files=8)
    valid = load_runs(spark, base, folder)
    sessions = _store(sessions_for_runs(clean_rows(tagged), valid), spark, folder, "sessions")
    edges = _store(run_charts.run_edges(sessions, valid), spark, folder, "edges")
    nodes, links = run_charts.run_charts(edges)
    nodes = _store(nodes, spark, folder, "nodes")
    links = _store(links, spark, folder, "links")
    labels = nodes.select("run_id", F.col("node_id").alias("source_id"), F.col("label").alias("source"))
    return links.join(labels, ["run_id", "source_id"]).select(
        "run_id", "source_id", "target_id", "source", F.col("color_key").alias("target"), "cnt")


def flows_narrowed(spark, base, out=None):
    """The shipped period's reports that depend on rows near it only, from just those rows.

    Writes the edges, and for each mode how many clean rows are in its range and in all.
    """
    clean = load_clean(spark, base)
    folder, ranges = output_folder(spark, out, "narrowed"), {}
    for mode in ("delete", "keep_entire", "generate_ALL"):
        settings = FlowSettings(**{**SHIPPED.__dict__, "mode": mode})
        ranges.setdefault(needed_times(settings, GAP_HOURS), []).append(settings)

    def within(times) -> Column:
        return (F.col("event_time") >= F.lit(times[0])) & (F.col("event_time") < F.lit(times[1]))

    edges = []
    for times, reports_ in ranges.items():
        sessions = sessionize(clean.where(within(times)), GAP_HOURS)
        edges += [path_flows(sessions, s).select(F.lit(s.mode).alias("mode"), *EDGE_COLUMNS) for s in reports_]
    counts = clean.agg(F.count(F.lit(1)).alias("all_rows"), *[
        F.count_if(within(times)).alias(s.mode) for times, reports_ in ranges.items() for s in reports_])
    modes = [s.mode for reports_ in ranges.values() for s in reports_]
    _store(counts.unpivot("all_rows", modes, "mode", "rows_in_range"), spark, folder, "rows")
    return _store(reduce(DataFrame.unionByName, edges), spark, folder, "edges")


def edges_daily(spark, base, out=None):
    """Daily delete-mode edge lists for the whole span; written partitioned by date."""
    edges = _store(daily_edges(load_sessions(spark, base)), spark, out, "edges_daily",
                   partition_by=["event_date"])
    return sort_edges(edges, by=["event_date"])


def edges_restated(spark, base):
    """Each date's edges as first published, two days after it began, and as they stand now."""
    return restated_edges(load_clean(spark, base, ["received_at"]), GAP_HOURS)


def compare_edges(a: DataFrame, b: DataFrame) -> DataFrame:
    """Edge-by-edge comparison of two edge lists: ``cnt_a, cnt_b, diff``."""
    joined = a.withColumnRenamed("cnt", "cnt_a").join(b.withColumnRenamed("cnt", "cnt_b"),
                                                      ["source", "target"], "full_outer")
    return sort_edges(joined.select(
        "source", "target", F.coalesce("cnt_a", F.lit(0)).cast("bigint").alias("cnt_a"),
        F.coalesce("cnt_b", F.lit(0)).cast("bigint").alias("cnt_b")).withColumn(
        "diff", F.col("cnt_b") - F.col("cnt_a")))


def sessions_merge_increment(spark, base, out=None, cutoff: str = "2024-11-15"):
    """Build the sessions table from rows received before ``cutoff``, then merge daily batches.

    Batches are the rows received on each later UTC date, merged in order; a
    batch touches any journey, old or new, and only touched journeys are
    renumbered.  Merged batches are logged, so a rerun skips them.
    """
    from pathflow.plans.reports import utc_wall_clock
    from pathflow.streaming.incremental import merge_batch, sessions_table as maintained

    table = output_folder(spark, out, "sessions_incremental")
    received = utc_wall_clock("received_at")
    late = received >= F.to_timestamp_ntz(F.lit(cutoff + " 00:00:00"))
    batch = F.when(late, F.to_date(received).cast("string")).when(~late, "initial")
    done = maintained(spark, table).notes
    # Times are parsed once and rows dealt to their batches in one pass.
    waiting = load_clean(spark, base, ["received_at"]).withColumn("batch", batch).where(F.col("batch").isNotNull() & ~F.col("batch").isin(*done))
    waiting = _store(waiting.hint("rebalance", "batch"), spark, None, "batches", partition_by=["batch"])
    if "initial" not in done:
        merge_batch(spark, table, waiting.where("batch = 'initial'"), "initial")
    for day in sorted(r[0] for r in waiting.where("batch != 'initial'").select("batch").distinct().collect()):
        merge_batch(spark, table, waiting.where(F.col("batch") == day), day)
    return maintained(spark, table).read().select(*SESSION_COLUMNS)


def flows_compare_periods(spark, base):
    """Two weekly delete-mode edge lists compared edge by edge."""
    sessions = load_sessions(spark, base)
    week = dict(mode="delete", depth=10, lanes=False)
    a = path_flows(sessions, FlowSettings(lower="2024-10-20", upper="2024-10-28", **week))
    b = path_flows(sessions, FlowSettings(lower="2024-10-27", upper="2024-11-04", **week))
    return compare_edges(a, b)


# ---------------------------------------------------------------- segments of the shipped report

def _shipped_transitions(spark, base) -> DataFrame:
    trans = flow_transitions(load_sessions(spark, base), SHIPPED)
    return trans.where(F.col("pos") <= SHIPPED.depth)


def _segment_edges(spark, base, column: str) -> DataFrame:
    devices = current_devices(read_table(spark, base, "devices")).select("device_id", column)
    trans = _shipped_transitions(spark, base).join(devices, "device_id", "left")
    seg = F.coalesce(F.col(column), F.lit("unknown")).alias(column)
    edges = trans.groupBy(seg, "source", "target").agg(F.count(F.lit(1)).alias("cnt"))
    return sort_edges(edges, by=[column])


def edges_by_segment(spark, base):
    """Shipped report's edges split by the device's current operating system."""
    return _segment_edges(spark, base, "os_name")


def edges_by_country(spark, base):
    """Shipped report's edges split by the device's current country."""
    return _segment_edges(spark, base, "country_iso_code")


def edges_distinct_devices(spark, base):
    """Shipped report's edges counted in distinct devices."""
    edges = _shipped_transitions(spark, base).groupBy("source", "target").agg(
        F.countDistinct("device_id").alias("devices"))
    return sort_edges(edges)


def approx_devices_per_edge(spark, base, rsd: float = 0.01):
    """Shipped report's edges with an estimated distinct device count (HyperLogLog++)."""
    edges = _shipped_transitions(spark, base).groupBy("source", "target").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"))
    return sort_edges(edges)


def dropoff_by_step(spark, base, depth: int = 10):
    """Paths of the shipped report reaching and ending at each step 1..depth."""
    rows = policy_rows(load_sessions(spark, base), SHIPPED.period, SHIPPED.mode)
    lengths = rows.groupBy(*PATH_KEY).agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("n").agg(F.count(F.lit(1)).alias("c"))
    reach = lengths.select(F.explode(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(depth)))).alias("step"),
                           "c", "n")
    per = reach.groupBy("step").agg(F.sum("c").alias("paths"),
                                    F.sum(F.when(F.col("n") == F.col("step"), F.col("c"))
                                          .otherwise(F.lit(0))).alias("ended"))
    steps = spark.range(1, depth + 1).select(F.col("id").cast("int").alias("step"))
    full = steps.join(per, "step", "left")
    return full.select(
        "step", F.coalesce("paths", F.lit(0)).cast("bigint").alias("paths"),
        F.coalesce("ended", F.lit(0)).cast("bigint").alias("ended")).withColumn(
        "share", F.when(F.col("paths") > 0, F.col("ended") / F.col("paths"))).orderBy("step")


# ---------------------------------------------------------------- session reports

def device_activity(spark, base):
    return reports.device_activity(load_sessions(spark, base))


def event_name_profile(spark, base):
    return reports.event_name_profile(load_sessions(spark, base))


def path_length_histogram(spark, base):
    return reports.path_length_histogram(load_sessions(spark, base))


def session_summary(spark, base, out=None):
    """One summary row per session; written as the session summary table."""
    return _store(reports.session_summary(load_sessions(spark, base)), spark, out, "session_summary")


def sessions_with_profile(spark, base, out=None):
    """Every session with the device profile that was in force when it started; written as a table."""
    found = reports.sessions_with_profile(load_sessions(spark, base), read_table(spark, base, "devices"))
    return _store(found, spark, out, "sessions_with_profile")


def session_skew_report(spark, base):
    """Journeys by size, heaviest first, with their sessions and running share of all events."""
    return reports.session_skew(load_sessions(spark, base))


def approx_session_duration_quantiles(spark, base):
    return reports.session_duration_quantiles(reports.session_summary(load_sessions(spark, base)))


def gap_histogram(spark, base):
    return reports.gap_histogram(load_sessions(spark, base))


def sessions_by_threshold(spark, base):
    return reports.sessions_by_threshold(load_sessions(spark, base))


def sessions_per_day(spark, base):
    return reports.sessions_per_day(load_sessions(spark, base))


def approx_devices_per_day(spark, base):
    return reports.approx_devices_per_day(load_sessions(spark, base))


def heavy_devices(spark, base):
    return reports.heavy_devices(load_clean(spark, base))


def late_arrivals(spark, base):
    return reports.late_arrivals(load_clean(spark, base, ["received_at"]))


def session_start_reconcile(spark, base):
    return reports.session_start_reconcile(load_clean(spark, base),
                                           read_table(spark, base, "session_starts"))


def name_variants(spark, base):
    return reports.name_variants(load_clean(spark, base))


def funnel_conversion_by_version(spark, base):
    return reports.funnel_conversion_by_version(load_sessions(spark, base, carry=["app_version_name"]))


def time_to_purchase(spark, base):
    return reports.time_to_purchase(load_sessions(spark, base))


def install_cohort_activity(spark, base):
    devices = current_devices(read_table(spark, base, "devices"))
    return reports.install_cohort_activity(load_sessions(spark, base), devices)


def funnel_stage_reach(spark, base):
    return funnels.funnel_stage_reach(load_sessions(spark, base), read_table(spark, base, "funnel_stages"))


def top_paths(spark, base, k: int = 20):
    return tp.top_paths(tp.session_rows(load_sessions(spark, base)), k)


def purchase_paths_top(spark, base, k: int = 20):
    return tp.top_paths(tp.rows_to_first_purchase(load_sessions(spark, base)), k)


def first_session_paths(spark, base, k: int = 20, depth: int = 10):
    return tp.top_paths(tp.first_session_rows(load_sessions(spark, base), depth), k, count_name="devices")


def approx_top_paths(spark, base, min_share: float = 0.0075):
    """Paths followed by at least ``min_share`` of sessions (exact counts from path fingerprints)."""
    return tp.frequent_paths(tp.session_rows(load_sessions(spark, base)), min_share)


def common_subpaths(spark, base):
    """Event sequences that at least 1% of sessions contain, wherever in the session."""
    return subpaths.common_subpaths(load_sessions(spark, base))


def markov_purchase_probability(spark, base):
    return chains.purchase_probability(load_sessions(spark, base))


def expected_steps_to_purchase(spark, base):
    return chains.expected_steps_to_purchase(load_sessions(spark, base))


def node_rank(spark, base):
    return chains.node_rank(load_sessions(spark, base))


# ---------------------------------------------------------------- models

def next_event_model(spark, base):
    """Next-event predictor (two previous names, backing off to one) trained on sessions."""
    from pathflow.plans import models
    return models.next_event_model(load_sessions(spark, base))


def purchase_propensity_model(spark, base):
    """Purchase propensity of sessions from their first events and the device's OS."""
    from pathflow.plans import models
    devices = current_devices(read_table(spark, base, "devices"))
    return models.purchase_propensity(load_sessions(spark, base), devices)


def session_clusters(spark, base):
    """Behaviour clusters of sessions."""
    from pathflow.plans import models
    return models.session_clusters(load_sessions(spark, base))
