"""The five period policies on a table built to tell them apart."""

import pytest
from pyspark.sql import functions as F

from builders import MODES_TABLE, clean_frame
from pathflow.operators.sessionize import sessionize
from pathflow.plans.flows import FlowSettings, path_flows

# Expected counts per edge before lanes: delete, keep, keep_entire, generate, generate_ALL, generate+end.
EXPECTED = {
    ("0_out_of_range", "1_out_of_range"): (0, 0, 0, 1, 0, 1),
    ("0_start", "1_begin_checkout"): (1, 0, 0, 0, 1, 0),
    ("0_start", "1_purchase"): (2, 1, 1, 2, 2, 2),
    ("0_start", "1_screen_view"): (2, 3, 2, 2, 2, 2),
    ("0_start", "1_search"): (1, 1, 1, 1, 1, 1),
    ("0_start", "1_start"): (0, 1, 0, 0, 0, 0),
    ("1_begin_checkout", "2_purchase"): (0, 0, 0, 0, 1, 0),
    ("1_out_of_range", "2_begin_checkout"): (0, 0, 0, 1, 0, 1),
    ("1_purchase", "2_end_of_path"): (0, 0, 0, 0, 0, 2),
    ("1_screen_view", "2_purchase"): (0, 1, 0, 0, 0, 0),
    ("1_screen_view", "2_search"): (1, 1, 1, 1, 1, 1),
    ("1_screen_view", "2_select_content"): (1, 1, 1, 1, 1, 1),
    ("1_search", "2_end_of_path"): (0, 0, 0, 0, 0, 1),
    ("1_start", "2_screen_view"): (0, 1, 0, 0, 0, 0),
    ("2_begin_checkout", "3_end_of_path"): (0, 0, 0, 0, 0, 1),
    ("2_screen_view", "3_begin_checkout"): (0, 1, 0, 0, 0, 0),
    ("2_search", "3_out_of_range"): (0, 0, 0, 1, 0, 1),
    ("2_search", "3_view_cart"): (0, 1, 0, 0, 0, 0),
    ("2_select_content", "3_add_to_cart"): (1, 1, 1, 1, 1, 1),
    ("3_add_to_cart", "4_begin_checkout"): (0, 0, 0, 0, 1, 0),
    ("3_add_to_cart", "4_end_of_path"): (0, 0, 0, 0, 0, 1),
    ("3_view_cart", "4_purchase"): (0, 1, 0, 0, 0, 0),
    ("4_begin_checkout", "5_purchase"): (0, 0, 0, 0, 1, 0),
}
COLUMNS = [("delete", False), ("keep", False), ("keep_entire", False), ("generate", False),
           ("generate_ALL", False), ("generate", True)]


@pytest.fixture(scope="module")
def sessions(spark):
    return sessionize(clean_frame(spark, MODES_TABLE), 12)


@pytest.mark.parametrize("col", range(len(COLUMNS)))
def test_mode_edges(sessions, col):
    mode, end = COLUMNS[col]
    got = {(r.source, r.target): r.cnt
           for r in path_flows(sessions, FlowSettings(mode=mode, end_of_path=end, lanes=False)).collect()}
    want = {k: v[col] for k, v in EXPECTED.items() if v[col]}
    assert got == want


def test_lanes(sessions):
    got = path_flows(sessions, FlowSettings(mode="generate", end_of_path=True, depth=3)).collect()
    lanes = {(r.source, r.target): r.cnt for r in got if "end_of_path" in r.source or "out_of_range" in r.source}
    assert lanes[("0_out_of_range", "1_out_of_range")] == 1
    assert lanes[("2_end_of_path", "3_end_of_path")] == 1
    assert ("3_out_of_range", "4_out_of_range") not in lanes


def test_empty_input_keeps_lanes(spark):
    empty = sessionize(clean_frame(spark, []), 12)
    got = path_flows(empty, FlowSettings(mode="generate", end_of_path=True, depth=3)).collect()
    assert len(got) == 6 and all(r.cnt == 1 for r in got)


def test_sorted_by_numeric_step(spark):
    rows = [(i, "d", 1, f"e{i}", f"2024-10-31 10:{i:02d}:00") for i in range(12)]
    got = path_flows(sessionize(clean_frame(spark, rows), 12),
                     FlowSettings(mode="delete", depth=12)).collect()
    assert [int(r.source.split("_")[0]) for r in got] == list(range(12))


def test_depth_drops_end_marker(spark):
    rows = [(i, "d", 1, f"e{i}", f"2024-10-31 10:{i:02d}:00") for i in range(10)]
    got = path_flows(sessionize(clean_frame(spark, rows), 12),
                     FlowSettings(mode="delete", depth=10, end_of_path=True, lanes=False)).collect()
    assert not any("end_of_path" in r.target for r in got)


def test_range_period_and_keep_entire_head(spark):
    rows = [(1, "d", 1, "a", "2024-10-29 23:00:00"), (2, "d", 1, "b", "2024-10-30 01:00:00"),
            (3, "e", 1, "a", "2024-10-31 05:00:00"), (4, "e", 1, "b", "2024-11-01 05:00:00")]
    s = sessionize(clean_frame(spark, rows), 12)
    got = {(r.source, r.target): r.cnt for r in path_flows(
        s, FlowSettings(lower="2024-10-29", upper="2024-11-01", mode="keep_entire", lanes=False)).collect()}
    assert got == {("0_start", "1_b"): 1, ("0_start", "1_a"): 1}
    for lo, up in (("2024-10-30", "2024-10-31"), ("2024-11-01", "2024-10-29")):
        assert path_flows(s, FlowSettings(lower=lo, upper=up, mode="delete", lanes=False)).count() == 0


def test_markers_need_two_cut_events(spark):
    rows = [(1, "d", 1, "a", "2024-10-30 20:00:00"), (2, "d", 1, "b", "2024-10-30 22:00:00"),
            (3, "d", 1, "c", "2024-10-31 08:00:00"), (4, "d", 1, "g", "2024-10-31 18:00:00"),
            (5, "d", 1, "e", "2024-11-01 02:00:00"), (6, "d", 1, "f", "2024-11-01 04:00:00"),
            (7, "s", 1, "a", "2024-10-30 22:00:00"), (8, "s", 1, "c", "2024-10-31 01:00:00"),
            (9, "s", 1, "e", "2024-11-01 00:00:00")]
    got = {(r.source, r.target): r.cnt for r in path_flows(
        sessionize(clean_frame(spark, rows), 12), FlowSettings(mode="generate", lanes=False)).collect()}
    assert got == {("0_out_of_range", "1_out_of_range"): 1, ("1_out_of_range", "2_c"): 1, ("2_c", "3_g"): 1,
                   ("3_g", "4_out_of_range"): 1, ("0_start", "1_c"): 1}


def test_funnel_completion_uses_last_row(spark):
    rows = [(1, "d", 1, "purchase", "2024-10-31 10:00:00"), (2, "d", 1, "view_cart", "2024-10-31 10:01:00")]
    got = {(r.source, r.target) for r in path_flows(
        sessionize(clean_frame(spark, rows), 12), FlowSettings(mode="generate_ALL", lanes=False)).collect()}
    assert got == {("0_start", "1_purchase"), ("1_purchase", "2_view_cart"), ("2_view_cart", "3_add_to_cart"),
                   ("3_add_to_cart", "4_begin_checkout"), ("4_begin_checkout", "5_purchase")}


def test_names_with_underscores_and_end_marker_rule(spark):
    rows = [(1, "d", 1, "2_factor", "2024-10-31 10:00:00"), (2, "d", 1, "покупка", "2024-10-31 10:01:00"),
            (3, "d", 1, "timeout_of_range", "2024-10-31 10:02:00")]
    got = {(r.source, r.target) for r in path_flows(
        sessionize(clean_frame(spark, rows), 12), FlowSettings(mode="delete", end_of_path=True,
                                                               lanes=False)).collect()}
    assert got == {("0_start", "1_2_factor"), ("1_2_factor", "2_покупка"), ("2_покупка", "3_timeout_of_range"),
                   ("3_timeout_of_range", "4_end_of_path")}


@pytest.mark.parametrize("bad", [dict(mode="Keep"), dict(mode="keep-entire"), dict(depth=0)])
def test_invalid_settings(sessions, bad):
    with pytest.raises(ValueError):
        path_flows(sessions, FlowSettings(**bad))
