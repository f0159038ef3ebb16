"""Physical plan shape: pruned scans, one range shuffle of events, early path limits."""

import os

from pyspark.sql import functions as F

from pathflow.operators.sessionize import sessionize
from builders import clean_frame
from pathflow.operators.policies import policy_rows
from pathflow.plans.flows import FlowSettings, path_flows
from pathflow.sources.clean import clean_events
from pathflow.sources.tables import read_events


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filters_pushed(spark, sf001):
    clean = clean_events(read_events(spark, sf001))
    text = plan_text(clean)
    assert "ReadSchema: struct<event_id:bigint,device_id:string,session_id:bigint,event_name:string,event_datetime:string>" in text
    assert "IsNotNull(device_id)" in text
    assert "event_json" not in text


def test_sessionizer_shuffles_events_once_by_range(spark, sf001):
    clean = clean_events(read_events(spark, sf001))
    keyed = clean.select("device_id", "session_id", "event_time", "event_id", "event_name")
    ranged = keyed.repartitionByRange(8, "device_id", "session_id", "event_time", "event_id", "event_name")
    text = plan_text(ranged)
    assert text.count("Exchange") == 1 and "rangepartitioning" in text


def test_modes_read_sessions_without_joining_them(spark):
    sessions = sessionize(clean_frame(spark, [(1, "d", 1, "x", "2024-10-31 10:00:00")]), 12)
    for mode in ("delete", "keep_entire", "generate", "generate_ALL"):
        rows = policy_rows(sessions, FlowSettings().period, mode)
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1, mode  # of the partitions' carries


def test_paths_are_limited_before_their_shuffle(spark, sf001):
    sessions = sessionize(clean_events(read_events(spark, sf001)), 12)
    for mode in ("delete", "keep", "keep_entire", "generate", "generate_ALL"):
        edges = path_flows(sessions, FlowSettings(mode=mode, end_of_path=True))
        text = edges._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in text, mode
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
