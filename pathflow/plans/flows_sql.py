"""Plain SQL of the flow reports, used to cross-check ``plans.flows``.

Written for DuckDB in the direct way: session-wide windows for the policies,
a theta join with the funnel for completion, and the depth limit applied only
at the end.  It shares no structure with the Spark plan, which trims paths early.
"""

from __future__ import annotations

from pathflow.operators.paths import DEFAULT_FUNNEL
from pathflow.operators.sessions_sql import sessions_sql


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def path_rows_sql(lower: str, upper: str, mode: str, gap_hours: int = 12,
                  funnel=DEFAULT_FUNNEL, end_of_path: bool = False) -> str:
    """CTEs ending in ``paths(device_id, session_id, session, pos, name, marker)``."""
    lo, up = f"DATE '{lower}'", f"DATE '{upper}'"
    in_period = f"(({lo} < event_date AND event_date < {up}) OR ({lo} = event_date AND event_date = {up}))"
    funnel_values = ", ".join(f"({i + 1}, {_quote(n)})" for i, n in enumerate(funnel))
    if mode in ("delete", "generate_ALL"):
        kept = "SELECT device_id, session_id, session, step AS ord, event_name AS name, FALSE AS marker FROM flagged WHERE in_period"
    elif mode == "keep":
        kept = """SELECT f.device_id, f.session_id, f.session, f.step AS ord, f.event_name AS name, FALSE AS marker
  FROM flagged f JOIN (SELECT DISTINCT device_id, session_id, session FROM flagged WHERE in_period) t
    USING (device_id, session_id, session)"""
    elif mode == "keep_entire":
        kept = f"""SELECT f.device_id, f.session_id, f.session, f.step AS ord, f.event_name AS name, FALSE AS marker
  FROM flagged f WHERE f.in_period AND NOT EXISTS (
    SELECT 1 FROM flagged b WHERE b.device_id = f.device_id AND b.session_id = f.session_id
      AND b.session = f.session AND b.event_date < {lo})"""
    elif mode == "generate":
        kept = """SELECT device_id, session_id, session, step AS ord,
    CASE WHEN in_period THEN event_name ELSE 'out_of_range' END AS name, NOT in_period AS marker
  FROM (SELECT *,
          lag(in_period) OVER w AS prev_in, lead(in_period) OVER w AS next_in,
          row_number() OVER w AS asc_rn,
          row_number() OVER (PARTITION BY device_id, session_id, session ORDER BY step DESC) AS desc_rn
        FROM flagged WINDOW w AS (PARTITION BY device_id, session_id, session ORDER BY step))
  WHERE in_period OR (COALESCE(prev_in, FALSE) OR COALESCE(next_in, FALSE))
                     AND asc_rn > 1 AND desc_rn > 1"""
    else:
        raise ValueError(mode)
    sql = f"""
WITH sessions AS ({sessions_sql(gap_hours)}),
flagged AS (SELECT *, {in_period} AS in_period FROM sessions),
kept AS ({kept}),
"""
    if mode == "generate_ALL":
        sql += f"""
funnel(stage_no, stage) AS (VALUES {funnel_values}),
lasts AS (
  SELECT k.device_id, k.session_id, k.session, k.ord, k.name FROM kept k
  WHERE k.ord = (SELECT max(ord) FROM kept k2 WHERE k2.device_id = k.device_id
                 AND k2.session_id = k.session_id AND k2.session = k.session)),
added AS (
  SELECT l.device_id, l.session_id, l.session, l.ord + g.stage_no * 0.001 AS ord, g.stage AS name,
         FALSE AS marker
  FROM lasts l JOIN funnel f ON f.stage = l.name JOIN funnel g ON g.stage_no > f.stage_no),
staged AS (SELECT * FROM kept UNION ALL SELECT * FROM added),
"""
    else:
        sql += "staged AS (SELECT * FROM kept),\n"
    if end_of_path:
        sql += """
final_rows AS (
  SELECT s.device_id, s.session_id, s.session, s.ord + 0.5 AS ord, 'end_of_path' AS name, FALSE AS marker
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id, session_id, session ORDER BY ord DESC) AS r
        FROM staged) s
  WHERE s.r = 1 AND s.name <> 'out_of_range'),
ended AS (SELECT * FROM staged UNION ALL SELECT * FROM final_rows),
"""
    else:
        sql += "ended AS (SELECT * FROM staged),\n"
    sql += """
paths AS (
  SELECT device_id, session_id, session, name, marker,
         CAST(row_number() OVER (PARTITION BY device_id, session_id, session ORDER BY ord) AS INT) AS pos
  FROM ended)
"""
    return sql


def flow_edges_sql(lower: str, upper: str, mode: str, depth: int = 10, end_of_path: bool = False,
                   gap_hours: int = 12, funnel=DEFAULT_FUNNEL, lanes: bool = True) -> str:
    """The edge list ``source, target, cnt`` of one report."""
    body = path_rows_sql(lower, upper, mode, gap_hours, funnel, end_of_path)
    lane_rows = []
    drop_root = ""
    if lanes and mode == "generate":
        drop_root = "WHERE source <> '0_out_of_range'"
        lane_rows.append("out_of_range")
    if lanes and end_of_path:
        lane_rows.append("end_of_path")
    lane_sql = "".join(
        f" UNION ALL SELECT CAST(k - 1 AS VARCHAR) || '_{n}', CAST(k AS VARCHAR) || '_{n}', CAST(1 AS BIGINT)"
        f" FROM range(1, {int(depth) + 1}) t(k)" for n in lane_rows)
    return body + f""",
trans AS (
  SELECT pos,
    CASE WHEN pos = 1 THEN CASE WHEN marker THEN '0_out_of_range' ELSE '0_start' END
         ELSE CAST(pos - 1 AS VARCHAR) || '_' || lag(name) OVER (PARTITION BY device_id, session_id, session ORDER BY pos)
    END AS source,
    CAST(pos AS VARCHAR) || '_' || name AS target
  FROM paths),
edges AS (
  SELECT source, target, CAST(count(*) AS BIGINT) AS cnt FROM trans WHERE pos <= {int(depth)}
  GROUP BY source, target),
result AS (SELECT source, target, cnt FROM edges {drop_root}{lane_sql})
SELECT source, target, cnt FROM result
ORDER BY CAST(split_part(source, '_', 1) AS INT), source, target
"""


SHIPPED_DAY = ("2024-10-31", "2024-10-31")

# Edge lists of the shipped one-day report in each mode, without and with drop-offs.
FLOWS_KEEP_ENTIRE_SQL = flow_edges_sql(*SHIPPED_DAY, "keep_entire")
FLOWS_KEEP_ENTIRE_END_SQL = flow_edges_sql(*SHIPPED_DAY, "keep_entire", end_of_path=True)
FLOWS_DELETE_SQL = flow_edges_sql(*SHIPPED_DAY, "delete")
FLOWS_DELETE_END_SQL = flow_edges_sql(*SHIPPED_DAY, "delete", end_of_path=True)
FLOWS_KEEP_SQL = flow_edges_sql(*SHIPPED_DAY, "keep")
FLOWS_KEEP_END_SQL = flow_edges_sql(*SHIPPED_DAY, "keep", end_of_path=True)
FLOWS_GENERATE_SQL = flow_edges_sql(*SHIPPED_DAY, "generate")
FLOWS_GENERATE_END_SQL = flow_edges_sql(*SHIPPED_DAY, "generate", end_of_path=True)
FLOWS_GENERATE_ALL_SQL = flow_edges_sql(*SHIPPED_DAY, "generate_ALL")
FLOWS_GENERATE_ALL_END_SQL = flow_edges_sql(*SHIPPED_DAY, "generate_ALL", end_of_path=True)
# Observed transitions of the generate report with drop-offs, without lanes.
FLOWS_NO_LANES_SQL = flow_edges_sql(*SHIPPED_DAY, "generate", end_of_path=True, lanes=False)

# Node table of the shipped report's diagram.
FLOW_CHART_NODES_SQL = f"""
WITH e AS ({FLOWS_KEEP_ENTIRE_SQL}),
ends AS (SELECT source AS label, CAST(0 AS BIGINT) AS inflow, cnt AS outflow FROM e
         UNION ALL SELECT target, cnt, CAST(0 AS BIGINT) FROM e),
n AS (SELECT label, CAST(sum(inflow) AS BIGINT) AS inflow, CAST(sum(outflow) AS BIGINT) AS outflow
      FROM ends GROUP BY label),
p AS (SELECT *, CAST(split_part(label, '_', 1) AS INT) AS step,
             substr(label, strpos(label, '_') + 1) AS name FROM n)
SELECT CAST(row_number() OVER (ORDER BY step, name) - 1 AS BIGINT) AS node_id, label, step, name,
       inflow, outflow, greatest(inflow, outflow) AS value
FROM p ORDER BY node_id
"""

# The reports of the shipped day that depend on rows near it only.
FLOWS_NARROWED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{mode}' AS mode, source, target, cnt FROM ({flow_edges_sql(*SHIPPED_DAY, mode)})"
    for mode in ("delete", "keep_entire", "generate_ALL"))
