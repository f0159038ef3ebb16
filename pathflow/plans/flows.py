"""Flow reports: the edge list behind a flow diagram.

``path_flows`` chains the operators: period policy -> first ``depth`` steps ->
funnel completion (``generate_ALL``) -> drop-off markers -> transitions -> edge
counts -> lanes -> sort.  The event rows are shuffled once by the sessionizer;
after the policy every path is cut to ``depth`` rows before its shuffle, and the
edge aggregation combines on the map side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.functions.periods import Period
from pathflow.operators.edges import (count_edges, end_of_path_lane, out_of_range_lane,
                                      sort_edges, transitions)
from pathflow.operators.paths import (DEFAULT_FUNNEL, append_end_of_path, complete_funnel,
                                      first_steps)
from pathflow.operators.policies import MODES, policy_rows


@dataclass(frozen=True)
class FlowSettings:
    """Settings of one flow report.

    ``lower``/``upper`` bound the period (see ``Period``), ``mode`` is one of
    ``delete, keep, keep_entire, generate, generate_ALL``, ``depth`` is the
    deepest step reported, ``end_of_path`` adds drop-off markers, ``funnel`` is
    used by ``generate_ALL`` and ``lanes`` adds the synthetic marker lanes.
    """

    lower: dt.date | str = "2024-10-31"
    upper: dt.date | str = "2024-10-31"
    mode: str = "keep_entire"
    depth: int = 10
    end_of_path: bool = False
    funnel: Sequence[str] = field(default=DEFAULT_FUNNEL)
    lanes: bool = True

    def validate(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"unknown mode {self.mode!r}; expected one of {MODES}")
        if int(self.depth) < 1:
            raise ValueError("depth must be >= 1")

    @property
    def period(self) -> Period:
        return Period(self.lower, self.upper)


def flow_paths(sessions: DataFrame, settings: FlowSettings) -> DataFrame:
    """Path rows of a report, numbered and cut at its depth, synthetic rows included."""
    settings.validate()
    rows = policy_rows(sessions, settings.period, settings.mode)
    paths = first_steps(rows, settings.depth)
    if settings.mode == "generate_ALL":
        paths = complete_funnel(paths, settings.funnel, settings.depth)
    if settings.end_of_path:
        paths = append_end_of_path(paths, settings.depth)
    return paths


def flow_transitions(sessions: DataFrame, settings: FlowSettings) -> DataFrame:
    """Transitions of a report, with their path key, up to its depth."""
    return transitions(flow_paths(sessions, settings))


def add_lanes(edges: DataFrame, settings: FlowSettings) -> DataFrame:
    if not settings.lanes:
        return edges
    if settings.mode == "generate":
        edges = out_of_range_lane(edges, settings.depth)
    if settings.end_of_path:
        edges = end_of_path_lane(edges, settings.depth)
    return edges


def path_flows(sessions: DataFrame, settings: FlowSettings | None = None, **kwargs) -> DataFrame:
    """The edge list ``source, target, cnt`` of one flow report, sorted.

    ``sessions`` is the output of ``operators.sessionize``; keyword arguments
    override fields of ``settings``.
    """
    settings = settings or FlowSettings()
    if kwargs:
        settings = FlowSettings(**{**settings.__dict__, **kwargs})
    edges = count_edges(flow_transitions(sessions, settings), settings.depth)
    return sort_edges(add_lanes(edges, settings))


def needed_times(settings: FlowSettings, gap_hours: int) -> tuple[dt.datetime, dt.datetime] | None:
    """The event times, from and until, that decide a report; None where whole sessions do.

    ``delete`` and ``generate_ALL`` only cut sessions between rows of the period.
    ``keep_entire`` also asks whether a session began before the lower bound, which a row
    within one gap of that bound shows.  An empty period needs no time at all.
    """
    if settings.mode not in ("delete", "generate_ALL", "keep_entire"):
        return None
    period, midnight = settings.period, dt.time()
    if period.is_empty:
        return (dt.datetime.combine(period.lower, midnight),) * 2
    end = dt.datetime.combine(period.last_day + dt.timedelta(days=1), midnight)
    if settings.mode == "keep_entire":
        return dt.datetime.combine(period.lower, midnight) - dt.timedelta(hours=gap_hours), end
    return dt.datetime.combine(period.first_day, midnight), end


def event_dates(clean: DataFrame) -> DataFrame:
    """Distinct dates of clean events, ascending, regardless of any period."""
    return clean.select(F.to_date("event_time").alias("event_date")).distinct().orderBy("event_date")
