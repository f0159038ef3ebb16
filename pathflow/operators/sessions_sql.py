"""Plain SQL of the sessions table, used to cross-check ``operators.sessionize``.

Written for DuckDB with ordinary journey windows; ``date_diff('hour', a, b)``
counts hour boundaries crossed, which is the gap rule.
"""

from pathflow.sources.clean_sql import CLEAN_EVENTS_SQL


def sessions_sql(gap_hours: int = 12) -> str:
    """Sessions table for one inactivity threshold."""
    return f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, session_id
                               ORDER BY event_time, event_id, event_name) AS step
  FROM clean),
gaps AS (
  SELECT *, COALESCE(date_diff('hour', lag(event_time) OVER (PARTITION BY device_id, session_id
                                                            ORDER BY step), event_time), 0) AS gap
  FROM numbered)
SELECT device_id, session_id, CAST(step AS INT) AS step, event_id, event_name, event_time,
       CAST(event_time AS DATE) AS event_date, CAST(gap AS BIGINT) AS gap,
       CAST(1 + SUM(CASE WHEN gap > {int(gap_hours)} THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id, session_id ORDER BY step
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session
FROM gaps
"""


# The sessions table with the standard 12-hour threshold.
SESSIONS_TABLE_SQL = sessions_sql(12)
