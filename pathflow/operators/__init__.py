"""Operators: sessionization, period policies, paths, transitions and chart tables."""

from pathflow.operators.sessionize import SESSION_COLUMNS, sessionize, sessions_table
from pathflow.operators.policies import (MODES, PATH_KEY, clip_to_period, flag_period,
                                         mark_out_of_range, overlapping_sessions, policy_rows,
                                         started_sessions)
from pathflow.operators.paths import (DEFAULT_FUNNEL, append_end_of_path, complete_funnel,
                                      first_steps, last_events)
from pathflow.operators.edges import (count_edges, end_of_path_lane, lane, out_of_range_lane,
                                      sort_edges, transitions)

__all__ = ["SESSION_COLUMNS", "sessionize", "sessions_table", "MODES", "PATH_KEY",
           "clip_to_period", "flag_period", "mark_out_of_range", "overlapping_sessions",
           "policy_rows", "started_sessions", "DEFAULT_FUNNEL", "append_end_of_path",
           "complete_funnel", "first_steps", "last_events", "count_edges", "end_of_path_lane",
           "lane", "out_of_range_lane", "sort_edges", "transitions"]
