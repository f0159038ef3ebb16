"""Activity reports over the sessions table.

All of them are aggregations keyed by device, name, date or session.  Spark
combines them on the map side, so a hot device or session never becomes one
large group; distinct counts are planned as two-level aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.operators.as_of import latest_version
from pathflow.operators.policies import PATH_KEY

PURCHASE = "purchase"
# Inactivity thresholds, in hours, compared by ``sessions_by_threshold``.
THRESHOLDS = (1, 3, 6, 12, 24, 48)


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant (``TIMESTAMP``) as UTC wall clock (``TIMESTAMP_NTZ``), whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def monday(d: Column | str) -> Column:
    """The Monday starting the ISO week of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def device_activity(sessions: DataFrame) -> DataFrame:
    """Per device: events, journeys, sessions, first and last event time, active days."""
    return sessions.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("journeys"),
        F.countDistinct("session_id", "session").alias("sessions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.countDistinct("event_date").alias("active_days"))


def event_name_profile(sessions: DataFrame) -> DataFrame:
    """Per exact event name: events, devices, sessions and the date range."""
    return sessions.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("device_id").alias("devices"),
        F.countDistinct("device_id", "session_id", "session").alias("sessions"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"))


def session_lengths(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*PATH_KEY).agg(F.count(F.lit(1)).alias("n_events"))


def path_length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of sessions per session length in events."""
    return (session_lengths(sessions).groupBy("n_events")
            .agg(F.count(F.lit(1)).alias("sessions")).orderBy("n_events"))


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per session: bounds, duration, length, first and last event, purchase flag."""
    agg = sessions.groupBy(*PATH_KEY).agg(
        F.min(F.struct("step", "event_time", "event_name")).alias("first"),
        F.max(F.struct("step", "event_time", "event_name")).alias("last"),
        F.count(F.lit(1)).alias("n_events"),
        F.max((F.col("event_name") == PURCHASE).cast("int")).alias("p"))
    return agg.select(
        *PATH_KEY, F.col("first.event_time").alias("started_at"),
        F.col("last.event_time").alias("ended_at"),
        F.timestamp_diff("SECOND", F.col("first.event_time"), F.col("last.event_time"))
        .cast("bigint").alias("duration_seconds"),
        "n_events", F.col("first.event_name").alias("first_event"),
        F.col("last.event_name").alias("last_event"), (F.col("p") == 1).alias("has_purchase"))


def device_profiles(devices: DataFrame) -> DataFrame:
    """Profile versions with ``from_time``, from when each is in force in UTC wall clock.

    A device's earliest version comes twice: the second one, ``backdated``, holds before it.
    """
    columns = ["os_name", "os_version", "app_version_name", "country_iso_code", "city", "tracker_name"]
    version = F.struct(F.col("updated_at").alias("profile_updated_at"), *columns)
    versions = devices.select("device_id", version.alias("v"))
    earliest = versions.groupBy("device_id").agg(F.min("v").alias("v"))
    always = F.to_timestamp_ntz(F.lit("0001-01-01 00:00:00"))
    return versions.select("device_id", utc_wall_clock("v.profile_updated_at").alias("from_time"), "v.*", F.lit(False).alias("backdated")) \
        .unionByName(earliest.select("device_id", always.alias("from_time"), "v.*", F.lit(True).alias("backdated")))


def sessions_with_profile(sessions: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per session with the device profile that was in force when it started.

    Sessions before a device's first profile get that one, ``backdated``; devices without a
    profile have NULL there.
    """
    starts = session_summary(sessions).select(*PATH_KEY, "started_at", "ended_at", "n_events", "has_purchase",
                                              F.col("started_at").alias("from_time"))
    profiles = device_profiles(devices)
    found = latest_version(starts, profiles, "device_id", "from_time")
    taken = [c for c in profiles.columns if c not in ("device_id", "from_time")]
    return found.select(*starts.columns[:-1], *[F.col(f"version.{c}").alias(c) for c in taken])


def session_skew(sessions: DataFrame) -> DataFrame:
    """How events spread over journeys: one row per journey, with its rank and the share up to that rank.

    Ranks and running shares depend on a journey's size alone.  So they are found over the
    distinct sizes, of which ``n`` events have fewer than the root of ``2 n``.
    """
    journeys = (sessions.groupBy(*PATH_KEY).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("device_id", "session_id").agg(
                    F.sum("n").alias("events"), F.count(F.lit(1)).alias("sessions"), F.max("n").alias("largest_session"))
                .checkpoint())
    heavier = Window.orderBy(F.desc("events"))
    before = heavier.rowsBetween(Window.unboundedPreceding, -1)
    sizes = journeys.groupBy("events").agg(F.count(F.lit(1)).alias("journeys"))
    rows = F.col("events") * F.col("journeys")
    total = F.sum(rows).over(Window.partitionBy())
    ranks = sizes.select(
        "events", (F.coalesce(F.sum("journeys").over(before), F.lit(0)) + 1).alias("rank"),
        (F.col("events") / total).alias("event_share"),
        (F.sum(rows).over(heavier.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("cumulative_share"))
    return journeys.join(ranks, "events").select(
        "rank", "device_id", "session_id", "events", "sessions", "largest_session", "event_share", "cumulative_share")


def session_duration_quantiles(summary: DataFrame, qs=(0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles; rank error at most ``1 / accuracy`` of the session count."""
    est = summary.select(F.percentile_approx(F.col("duration_seconds").cast("double"),
                                             list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "seconds")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("seconds").cast("double").alias("seconds"))


def gap_histogram(sessions: DataFrame) -> DataFrame:
    """Rows per hour-boundary gap, over steps 2 and later of every journey."""
    return (sessions.where(F.col("step") >= 2).groupBy("gap")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("gap"))


def sessions_by_threshold(sessions: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Session counts for several inactivity thresholds, from one pass over the gaps.

    A journey has one session plus one per gap above the threshold, so every
    threshold is a conditional count over the same rows.
    """
    sums = [F.sum((F.col("gap") > h).cast("long")).alias(f"g{h}") for h in thresholds]
    totals = sessions.agg(F.sum((F.col("step") == 1).cast("long")).alias("journeys"), *sums)
    rows = F.array(*[F.struct(F.lit(h).alias("threshold_hours"),
                              F.col(f"g{h}").alias("extra")) for h in thresholds])
    return totals.select("journeys", F.explode(rows).alias("r")).select(
        F.col("r.threshold_hours").cast("int").alias("threshold_hours"),
        F.coalesce(F.col("journeys"), F.lit(0)).cast("bigint").alias("journeys"),
        (F.coalesce(F.col("journeys"), F.lit(0)) + F.coalesce(F.col("r.extra"), F.lit(0)))
        .cast("bigint").alias("sessions"))


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Per date: events, active devices and sessions whose first row falls on it."""
    return sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("device_id").alias("devices"),
        F.sum(F.col("new_session").cast("long")).alias("sessions_started")).orderBy("event_date")


def approx_devices_per_day(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per date (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (sessions.groupBy("event_date")
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"))
            .orderBy("event_date"))


def heavy_devices(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most clean events, with their share of all clean events."""
    total = clean.select(F.count(F.lit(1))).scalar()
    per = clean.groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    top = per.orderBy(F.desc("events"), "device_id").limit(k)
    w = Window.orderBy(F.desc("events"), "device_id")
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "events",
                      (F.col("events") / F.lit(total)).alias("share"))


def late_arrivals(clean_with_received: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per event date: events, events received more than ``late_hours`` late, and the largest delay."""
    event_us = F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("event_time"))
    delay_us = F.unix_micros("received_at") - event_us
    rows = clean_with_received.select(F.to_date("event_time").alias("event_date"),
                                      delay_us.alias("delay_us"))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("delay_us") > int(late_hours * 3600 * 1_000_000)).cast("long")).alias("late_events"),
        (F.max("delay_us") / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours")).orderBy("event_date")


def session_start_reconcile(clean: DataFrame, starts: DataFrame) -> DataFrame:
    """Match SDK session-start records with journeys seen in events (full outer join)."""
    journeys = clean.groupBy("device_id", "session_id").agg(
        F.min("event_time").alias("first_event_time"), F.count(F.lit(1)).alias("events"))
    start_rows = starts.groupBy("device_id", "session_id").agg(
        F.min(utc_wall_clock("session_start_datetime")).alias("start_time"))
    joined = journeys.withColumn("_e", F.lit(True)).join(
        start_rows.withColumn("_s", F.lit(True)), ["device_id", "session_id"], "full_outer")
    status = (F.when(F.col("_e") & F.col("_s"), F.lit("both"))
              .when(F.col("_e"), F.lit("events_only")).otherwise(F.lit("start_only")))
    return joined.select("device_id", "session_id", status.alias("status"), "start_time",
                         "first_event_time", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def normalized_name(name: Column | str) -> Column:
    """Event name trimmed, lower-cased and with inner runs of blanks turned into one underscore."""
    name = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", "_")


def name_variants(clean: DataFrame) -> DataFrame:
    """Exact names that share a normalized form with at least one other exact name."""
    per = clean.groupBy("event_name").agg(F.count(F.lit(1)).alias("events")) \
        .withColumn("normalized", normalized_name("event_name"))
    groups = per.groupBy("normalized").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    return (per.join(groups, "normalized", "left_semi")
            .select("normalized", "event_name", "events").orderBy("normalized", "event_name"))


def funnel_conversion_by_version(sessions: DataFrame) -> DataFrame:
    """Share of sessions with a purchase, by the app version of the session's first row."""
    per = sessions.groupBy(*PATH_KEY).agg(
        F.min_by("app_version_name", "step").alias("app_version_name"),
        F.max((F.col("event_name") == PURCHASE).cast("int")).alias("p"))
    return per.groupBy("app_version_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("p").cast("bigint").alias("purchasing")
    ).withColumn("conversion", F.col("purchasing") / F.col("sessions")).orderBy("app_version_name")


def time_to_purchase(sessions: DataFrame) -> DataFrame:
    """Per purchasing session: whole seconds and steps from its first row to its first purchase."""
    per = sessions.groupBy(*PATH_KEY).agg(
        F.min(F.struct("step", "event_time")).alias("first"),
        F.min(F.when(F.col("event_name") == PURCHASE, F.struct("step", "event_time", "seq")))
        .alias("buy"))
    return per.where(F.col("buy").isNotNull()).select(
        *PATH_KEY,
        F.timestamp_diff("SECOND", F.col("first.event_time"), F.col("buy.event_time"))
        .cast("bigint").alias("seconds"),
        F.col("buy.seq").cast("int").alias("steps_to_purchase"))


def install_cohort_activity(sessions: DataFrame, devices_now: DataFrame) -> DataFrame:
    """Retention grid: devices active per week since install, by install week."""
    cohorts = devices_now.select(
        "device_id", monday(F.to_date(utc_wall_clock("install_datetime"))).alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = sessions.select("device_id", monday("event_date").alias("week")).distinct()
    active = weeks.join(cohorts, "device_id", "inner").select(
        "device_id", "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
    grid = active.groupBy("cohort_week", "weeks_since").agg(
        F.countDistinct("device_id").alias("devices"))
    return grid.join(sizes, "cohort_week", "inner").select(
        "cohort_week", "weeks_since", "devices", "cohort_size").orderBy("cohort_week", "weeks_since")
