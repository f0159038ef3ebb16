"""Plain SQL of the session and segment reports, used to cross-check the Spark jobs.

Written for DuckDB over views named after the tables.  Each statement builds
the sessions table with ordinary journey windows and then states the report
directly (collected lists for paths, windows for first rows).
"""

from pathflow.operators.sessions_sql import SESSIONS_TABLE_SQL
from pathflow.plans.flows_sql import flow_edges_sql, path_rows_sql
from pathflow.sources.clean_sql import CLEAN_EVENTS_SQL, EVENT_TIME_SQL

_S = f"WITH s AS ({SESSIONS_TABLE_SQL})"

# Per-device activity.
DEVICE_ACTIVITY_SQL = f"""{_S}
SELECT device_id, count(*) AS events, count(DISTINCT session_id) AS journeys,
       count(DISTINCT (session_id, session)) AS sessions, min(event_time) AS first_time,
       max(event_time) AS last_time, count(DISTINCT event_date) AS active_days
FROM s GROUP BY device_id"""

# Per exact event name: volume, reach and date range.
EVENT_NAME_PROFILE_SQL = f"""{_S}
SELECT event_name, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(DISTINCT (device_id, session_id, session)) AS sessions,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM s GROUP BY event_name"""

# Sessions per session length.
PATH_LENGTH_HISTOGRAM_SQL = f"""{_S}
SELECT n_events, count(*) AS sessions FROM (
  SELECT count(*) AS n_events FROM s GROUP BY device_id, session_id, session)
GROUP BY n_events ORDER BY n_events"""

# One summary row per session.
SESSION_SUMMARY_SQL = f"""{_S},
b AS (SELECT device_id, session_id, session, min(step) AS s0, max(step) AS s1, count(*) AS n_events,
             bool_or(event_name = 'purchase') AS has_purchase
      FROM s GROUP BY device_id, session_id, session)
SELECT b.device_id, b.session_id, b.session, f.event_time AS started_at, l.event_time AS ended_at,
       CAST(floor(epoch(l.event_time) - epoch(f.event_time)) AS BIGINT) AS duration_seconds,
       b.n_events, f.event_name AS first_event, l.event_name AS last_event, b.has_purchase
FROM b JOIN s f ON f.device_id = b.device_id AND f.session_id = b.session_id AND f.step = b.s0
       JOIN s l ON l.device_id = b.device_id AND l.session_id = b.session_id AND l.step = b.s1"""

# Rows per hour-boundary gap after the first step.
GAP_HISTOGRAM_SQL = f"""{_S}
SELECT gap, count(*) AS rows FROM s WHERE step >= 2 GROUP BY gap ORDER BY gap"""

# Sessions for several thresholds.
SESSIONS_BY_THRESHOLD_SQL = f"""{_S},
t(threshold_hours) AS (VALUES (1), (3), (6), (12), (24), (48))
SELECT CAST(t.threshold_hours AS INT) AS threshold_hours,
       (SELECT count(DISTINCT (device_id, session_id)) FROM s) AS journeys,
       CAST((SELECT count(DISTINCT (device_id, session_id)) FROM s)
            + (SELECT count(*) FROM s WHERE s.gap > t.threshold_hours) AS BIGINT) AS sessions
FROM t ORDER BY 1"""

# Daily activity.
SESSIONS_PER_DAY_SQL = f"""{_S},
starts AS (SELECT event_date, count(*) AS n FROM (
             SELECT device_id, session_id, session, min(step) AS s0 FROM s GROUP BY ALL) b
           JOIN s USING (device_id, session_id, session) WHERE s.step = b.s0 GROUP BY event_date)
SELECT d.event_date, d.events, d.devices, CAST(COALESCE(starts.n, 0) AS BIGINT) AS sessions_started
FROM (SELECT event_date, count(*) AS events, count(DISTINCT device_id) AS devices FROM s GROUP BY 1) d
LEFT JOIN starts USING (event_date) ORDER BY 1"""

# The ten devices with the most clean events.
HEAVY_DEVICES_SQL = f"""WITH c AS ({CLEAN_EVENTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id) AS INT) AS rank, device_id, events,
       events / (SELECT count(*) FROM c) AS share
FROM (SELECT device_id, count(*) AS events FROM c GROUP BY device_id)
ORDER BY events DESC, device_id LIMIT 10"""

# Per event date: late deliveries.
LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT device_id, session_id, event_name, received_at, {EVENT_TIME_SQL} AS event_time
           FROM app_events)
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       CAST(sum(CASE WHEN epoch_us(received_at) - epoch_us(event_time) > 86400000000 THEN 1 ELSE 0 END)
            AS BIGINT) AS late_events,
       max(epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM r
WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND event_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1 ORDER BY 1"""

# Session-start records against journeys in events.
SESSION_START_RECONCILE_SQL = f"""WITH c AS ({CLEAN_EVENTS_SQL}),
j AS (SELECT device_id, session_id, min(event_time) AS first_event_time, count(*) AS events
      FROM c GROUP BY 1, 2),
st AS (SELECT device_id, session_id,
              min(make_timestamp(epoch_us(session_start_datetime))) AS start_time
       FROM session_starts GROUP BY 1, 2)
SELECT COALESCE(j.device_id, st.device_id) AS device_id, COALESCE(j.session_id, st.session_id) AS session_id,
       CASE WHEN j.device_id IS NOT NULL AND st.device_id IS NOT NULL THEN 'both'
            WHEN j.device_id IS NOT NULL THEN 'events_only' ELSE 'start_only' END AS status,
       st.start_time, j.first_event_time, CAST(COALESCE(j.events, 0) AS BIGINT) AS events
FROM j FULL OUTER JOIN st ON j.device_id = st.device_id AND j.session_id = st.session_id"""

# Exact names sharing a normalized form.
NAME_VARIANTS_SQL = f"""WITH c AS ({CLEAN_EVENTS_SQL}),
n AS (SELECT event_name, count(*) AS events,
             regexp_replace(lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')), '\\s+', '_', 'g') AS normalized
      FROM c GROUP BY event_name)
SELECT normalized, event_name, events FROM n
WHERE normalized IN (SELECT normalized FROM n GROUP BY normalized HAVING count(*) >= 2)
ORDER BY normalized, event_name"""

# Seconds and steps from a session's first row to its first purchase.
TIME_TO_PURCHASE_SQL = f"""{_S},
b AS (SELECT device_id, session_id, session, min(step) AS s0,
             min(CASE WHEN event_name = 'purchase' THEN step END) AS sp
      FROM s GROUP BY ALL HAVING sp IS NOT NULL)
SELECT b.device_id, b.session_id, b.session,
       CAST(floor(epoch(p.event_time) - epoch(f.event_time)) AS BIGINT) AS seconds,
       CAST(b.sp - b.s0 + 1 AS INT) AS steps_to_purchase
FROM b JOIN s f ON f.device_id = b.device_id AND f.session_id = b.session_id AND f.step = b.s0
       JOIN s p ON p.device_id = b.device_id AND p.session_id = b.session_id AND p.step = b.sp"""

_PATHS = f"""{_S},
p AS (SELECT device_id, session_id, session, list(event_name ORDER BY step) AS path
      FROM s GROUP BY ALL)"""

# The 20 most frequent complete session paths.
TOP_PATHS_SQL = f"""{_PATHS}
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INT) AS rank, path, sessions
FROM (SELECT path, count(*) AS sessions FROM p GROUP BY path)
ORDER BY sessions DESC, path LIMIT 20"""

# The 20 most common paths up to a session's first purchase.
PURCHASE_PATHS_TOP_SQL = f"""{_S},
b AS (SELECT device_id, session_id, session, min(CASE WHEN event_name = 'purchase' THEN step END) AS sp
      FROM s GROUP BY ALL HAVING sp IS NOT NULL),
p AS (SELECT s.device_id, s.session_id, s.session, list(s.event_name ORDER BY s.step) AS path
      FROM s JOIN b USING (device_id, session_id, session) WHERE s.step <= b.sp GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INT) AS rank, path, sessions
FROM (SELECT path, count(*) AS sessions FROM p GROUP BY path)
ORDER BY sessions DESC, path LIMIT 20"""

# Most common first-ten-step paths of devices' first sessions.
FIRST_SESSION_PATHS_SQL = f"""{_S},
f AS (SELECT device_id, arg_min((session_id, session), (event_time, session_id, session)) AS k
      FROM s GROUP BY device_id),
r AS (SELECT s.*, row_number() OVER (PARTITION BY s.device_id ORDER BY s.step) AS rn
      FROM s JOIN f ON s.device_id = f.device_id AND s.session_id = f.k[1] AND s.session = f.k[2]),
p AS (SELECT device_id, list(event_name ORDER BY step) AS path FROM r WHERE rn <= 10 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY devices DESC, path) AS INT) AS rank, path, devices
FROM (SELECT path, count(*) AS devices FROM p GROUP BY path)
ORDER BY devices DESC, path LIMIT 20"""

_SHIPPED_PATHS = path_rows_sql("2024-10-31", "2024-10-31", "keep_entire")
_SHIPPED_TRANS = _SHIPPED_PATHS + """,
trans AS (
  SELECT device_id, pos,
    CASE WHEN pos = 1 THEN CASE WHEN marker THEN '0_out_of_range' ELSE '0_start' END
         ELSE CAST(pos - 1 AS VARCHAR) || '_' || lag(name) OVER (PARTITION BY device_id, session_id, session ORDER BY pos)
    END AS source,
    CAST(pos AS VARCHAR) || '_' || name AS target
  FROM paths)"""

# Shipped report's edges counted in distinct devices.
EDGES_DISTINCT_DEVICES_SQL = _SHIPPED_TRANS + """
SELECT source, target, count(DISTINCT device_id) AS devices FROM trans WHERE pos <= 10
GROUP BY 1, 2 ORDER BY CAST(split_part(source, '_', 1) AS INT), source, target"""

_CURRENT = """cur AS (SELECT device_id, os_name, country_iso_code FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC) AS rn FROM devices) WHERE rn = 1)"""

# Shipped report's edges by current operating system.
EDGES_BY_SEGMENT_SQL = _SHIPPED_TRANS + ", " + _CURRENT + """
SELECT COALESCE(cur.os_name, 'unknown') AS os_name, source, target, count(*) AS cnt
FROM trans LEFT JOIN cur USING (device_id) WHERE pos <= 10 GROUP BY 1, 2, 3"""

# Shipped report's edges by current country.
EDGES_BY_COUNTRY_SQL = _SHIPPED_TRANS + ", " + _CURRENT + """
SELECT COALESCE(cur.country_iso_code, 'unknown') AS country_iso_code, source, target, count(*) AS cnt
FROM trans LEFT JOIN cur USING (device_id) WHERE pos <= 10 GROUP BY 1, 2, 3"""

# Paths of the shipped report reaching and ending at each step.
DROPOFF_BY_STEP_SQL = _SHIPPED_PATHS + """,
lens AS (SELECT count(*) AS n FROM paths GROUP BY device_id, session_id, session),
k(step) AS (SELECT * FROM range(1, 11))
SELECT CAST(k.step AS INT) AS step,
       (SELECT count(*) FROM lens WHERE n >= k.step) AS paths,
       (SELECT count(*) FROM lens WHERE n = k.step) AS ended,
       CASE WHEN (SELECT count(*) FROM lens WHERE n >= k.step) > 0
            THEN (SELECT count(*) FROM lens WHERE n = k.step) / (SELECT count(*) FROM lens WHERE n >= k.step)
       END AS share
FROM k ORDER BY 1"""

# Daily single-day delete-mode edge lists.
EDGES_DAILY_SQL = f"""{_S},
r AS (SELECT *, row_number() OVER (PARTITION BY device_id, session_id, session, event_date ORDER BY step) AS pos
      FROM s),
t AS (SELECT event_date, pos,
        CASE WHEN pos = 1 THEN '0_start'
             ELSE CAST(pos - 1 AS VARCHAR) || '_' || lag(event_name) OVER (
                  PARTITION BY device_id, session_id, session, event_date ORDER BY pos) END AS source,
        CAST(pos AS VARCHAR) || '_' || event_name AS target
      FROM r)
SELECT event_date, source, target, count(*) AS cnt FROM t WHERE pos <= 10 GROUP BY 1, 2, 3"""

# Raw event times by text form.
TIME_FORMAT_PROFILE_SQL = r"""
WITH f AS (
  SELECT CASE
    WHEN event_datetime IS NULL THEN 'null'
    WHEN ok IS NULL THEN 'unreadable'
    WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'iso_space'
    WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN 'iso_t'
    WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN 'iso_offset'
    WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.\d{1,9}') THEN 'iso_fraction'
    WHEN regexp_full_match(event_datetime, '\d{4}-\d{2}-\d{2}') THEN 'date_only'
    WHEN regexp_full_match(event_datetime, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}') THEN 'dotted'
    WHEN regexp_full_match(event_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN 'slashed'
    WHEN regexp_full_match(event_datetime, '\d{14}') THEN 'compact14'
    WHEN regexp_full_match(event_datetime, '\d{9,10}') THEN 'unix_seconds'
    ELSE 'rfc_gmt' END AS form
  FROM (SELECT event_datetime, (""" + EVENT_TIME_SQL + r""") AS ok FROM app_events))
SELECT form, count(*) AS rows FROM f GROUP BY form ORDER BY form"""

# Share of sessions with a purchase by the app version of the session's first row.
FUNNEL_CONVERSION_BY_VERSION_SQL = f"""
WITH c AS (SELECT event_id, device_id, session_id, event_name, app_version_name,
                  {EVENT_TIME_SQL} AS event_time FROM app_events
           WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND event_name IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id, session_id
                                   ORDER BY event_time, event_id, event_name) AS step
      FROM c WHERE event_time IS NOT NULL),
g AS (SELECT *, COALESCE(date_diff('hour', lag(event_time) OVER (PARTITION BY device_id, session_id
                                                                ORDER BY step), event_time), 0) AS gap
      FROM n),
s AS (SELECT *, 1 + SUM(CASE WHEN gap > 12 THEN 1 ELSE 0 END) OVER (
          PARTITION BY device_id, session_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS session FROM g),
per AS (SELECT device_id, session_id, session, arg_min_null(app_version_name, step) AS app_version_name,
               max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS p
        FROM s GROUP BY ALL)
SELECT app_version_name, count(*) AS sessions, CAST(sum(p) AS BIGINT) AS purchasing,
       sum(p) / count(*) AS conversion
FROM per GROUP BY app_version_name ORDER BY app_version_name"""

# Devices active per week since install, by install week.
INSTALL_COHORT_ACTIVITY_SQL = f"""{_S},
cur AS (SELECT device_id, CAST(make_timestamp(epoch_us(install_datetime)) AS DATE) AS d FROM (
          SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC) AS rn FROM devices)
        WHERE rn = 1),
coh AS (SELECT device_id, d - CAST((isodow(d) - 1) AS INT) AS cohort_week FROM cur),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY 1),
act AS (SELECT DISTINCT device_id, event_date - CAST((isodow(event_date) - 1) AS INT) AS week FROM s)
SELECT coh.cohort_week, CAST((act.week - coh.cohort_week) / 7 AS INT) AS weeks_since,
       count(DISTINCT act.device_id) AS devices, sizes.cohort_size
FROM act JOIN coh USING (device_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 4"""

# Two weekly delete-mode edge lists compared edge by edge.
FLOWS_COMPARE_PERIODS_SQL = (
    "WITH a AS (SELECT * FROM (" + flow_edges_sql("2024-10-20", "2024-10-28", "delete", lanes=False)
    + ")), b AS (SELECT * FROM (" + flow_edges_sql("2024-10-27", "2024-11-04", "delete", lanes=False)
    + """)) 
SELECT COALESCE(a.source, b.source) AS source, COALESCE(a.target, b.target) AS target,
       COALESCE(a.cnt, 0) AS cnt_a, COALESCE(b.cnt, 0) AS cnt_b, COALESCE(b.cnt, 0) - COALESCE(a.cnt, 0) AS diff
FROM a FULL OUTER JOIN b ON a.source = b.source AND a.target = b.target""")

# Sessions with the profile version in force at their start, else the device's earliest one.
SESSIONS_WITH_PROFILE_SQL = f"""
WITH x AS ({SESSION_SUMMARY_SQL}),
d AS (SELECT DISTINCT *, make_timestamp(epoch_us(updated_at)) AS t FROM devices),
m AS (SELECT x.device_id, x.session_id, x.session, x.started_at, x.ended_at, x.n_events, x.has_purchase,
             d.updated_at AS profile_updated_at, d.os_name, d.os_version, d.app_version_name, d.country_iso_code,
             d.city, d.tracker_name, d.t > x.started_at AS backdated,
             row_number() OVER (PARTITION BY x.device_id, x.session_id, x.session
                                ORDER BY d.t > x.started_at, CASE WHEN d.t > x.started_at THEN d.t END, d.t DESC) AS nth
      FROM x LEFT JOIN d ON d.device_id = x.device_id)
SELECT * EXCLUDE (nth) FROM m WHERE nth = 1"""

# Journeys by number of events, with their running share of all events.
SESSION_SKEW_SQL = f"""{_S},
c AS (SELECT device_id, session_id, session, count(*) AS n FROM s GROUP BY ALL),
j AS (SELECT device_id, session_id, CAST(sum(n) AS BIGINT) AS events, count(*) AS sessions, max(n) AS largest_session
      FROM c GROUP BY ALL)
SELECT rank() OVER (ORDER BY events DESC) AS rank, device_id, session_id, events, sessions, largest_session,
       events / sum(events) OVER () AS event_share,
       sum(events) OVER (ORDER BY events DESC) / sum(events) OVER () AS cumulative_share
FROM j"""

# Every date's edges twice: from the rows received within two days of its beginning, and from all.
EDGES_RESTATED_SQL = f"""
WITH clean AS (SELECT *, {EVENT_TIME_SQL} AS event_time, make_timestamp(epoch_us(received_at)) AS received FROM app_events),
dates AS (SELECT DISTINCT CAST(event_time AS DATE) AS d FROM ({CLEAN_EVENTS_SQL})),
versions AS (SELECT d, v, CASE v WHEN 'published' THEN d + INTERVAL 2 DAY END AS until
             FROM dates, (VALUES ('published'), ('final')) AS names(v)),
r AS (SELECT d, v, device_id, session_id, event_name, event_time,
             row_number() OVER (PARTITION BY d, v, device_id, session_id ORDER BY event_time, event_id, event_name) AS step
      FROM versions JOIN clean ON until IS NULL OR received < until
      WHERE device_id IS NOT NULL AND session_id IS NOT NULL AND event_name IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, COALESCE(date_diff('hour', lag(event_time) OVER (PARTITION BY d, v, device_id, session_id ORDER BY step),
                                   event_time), 0) > 12 AS cut FROM r),
s AS (SELECT *, sum(CAST(cut AS INT)) OVER (PARTITION BY d, v, device_id, session_id ORDER BY step) AS session FROM g),
p AS (SELECT *, row_number() OVER (PARTITION BY d, v, device_id, session_id, session ORDER BY step) AS pos
      FROM s WHERE CAST(event_time AS DATE) = d),
t AS (SELECT d, v, pos, CASE WHEN pos = 1 THEN '0_start' ELSE CAST(pos - 1 AS VARCHAR) || '_' || lag(event_name) OVER (
               PARTITION BY d, v, device_id, session_id, session ORDER BY pos) END AS source,
             CAST(pos AS VARCHAR) || '_' || event_name AS target FROM p)
SELECT d AS event_date, source, target, count(*) FILTER (v = 'published') AS cnt_published,
       count(*) FILTER (v = 'final') AS cnt_final, cnt_final - cnt_published AS diff
FROM t WHERE pos <= 10 GROUP BY 1, 2, 3"""
