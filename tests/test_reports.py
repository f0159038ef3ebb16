"""Reports without a plain-SQL statement, checked against direct computations."""

import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import clean_frame
from pathflow.operators.graph import flow_links, flow_nodes
from pathflow.operators.sessionize import sessionize
from pathflow.plans import chains, funnels, jobs, models, top_paths as tp
from pathflow.plans.flows import FlowSettings, path_flows
from pathflow.plans.reports import session_duration_quantiles, session_summary


@pytest.fixture(scope="module")
def sample_sessions(spark, sf001):
    return jobs.load_sessions(spark, sf001).checkpoint(eager=True)


@pytest.fixture(scope="module")
def sample_paths(sample_sessions):
    pdf = sample_sessions.select("device_id", "session_id", "session", "step", "seq", "event_name").toPandas()
    return pdf.sort_values(["device_id", "session_id", "session", "step"])


def test_seq_is_position_in_session(sample_paths):
    want = sample_paths.groupby(["device_id", "session_id", "session"]).cumcount() + 1
    assert (sample_paths["seq"].values == want.values).all()


def test_top_paths_by_fingerprint_equal_brute_force(sample_sessions, sample_paths):
    paths = sample_paths.groupby(["device_id", "session_id", "session"])["event_name"].apply(tuple)
    counts = paths.value_counts()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = tp.top_paths(tp.session_rows(sample_sessions), 20).collect()
    assert [(tuple(r.path), r.sessions) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_top_paths_ties_and_prefixes(spark):
    # Made-up sessions: equal counts are broken by path, a prefix sorting first.
    rows, i = [], 0
    for dev, names in [("a", "xy"), ("b", "x"), ("c", "xyz"), ("d", "y"), ("e", "xy"), ("f", "x")]:
        for k, n in enumerate(names):
            rows.append((i, dev, 1, n, f"2024-10-31 10:0{k}:00"))
            i += 1
    got = tp.top_paths(tp.session_rows(sessionize(clean_frame(spark, rows), 12)), 3).collect()
    assert [(r.rank, r.path, r.sessions) for r in got] == [(1, ["x"], 2), (2, ["x", "y"], 2), (3, ["x", "y", "z"], 1)]


def test_approx_top_paths_bounds(sample_sessions, sample_paths):
    paths = sample_paths.groupby(["device_id", "session_id", "session"])["event_name"].apply(tuple)
    counts, n = paths.value_counts(), len(paths)
    got = {tuple(r.path): r.sessions for r in tp.frequent_paths(tp.session_rows(sample_sessions), 0.0075).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_duration_quantiles_within_rank_error(sample_sessions):
    durations = np.sort(np.array([r[0] for r in session_summary(sample_sessions)
                                  .select("duration_seconds").collect()]))
    got = {r.q: r.seconds for r in session_duration_quantiles(session_summary(sample_sessions)).collect()}
    n = len(durations)
    for q in (0.5, 0.9, 0.99):
        lo = durations[max(0, int(np.floor((q - 0.01) * n)) - 1)]
        hi = durations[min(n - 1, int(np.ceil((q + 0.01) * n)))]
        assert lo <= got[q] <= hi


def test_funnel_reach_is_greedy_subsequence(spark, sample_sessions, sample_paths, sf001):
    stages = spark.read.parquet(os.path.join(sf001, "funnel_stages.parquet"))
    got = {(r.funnel_name, r.stage_no): r.sessions
           for r in funnels.funnel_stage_reach(sample_sessions, stages).collect()}
    seqs = sample_paths.groupby(["device_id", "session_id", "session"])["event_name"].apply(list)
    for name, defs in funnels.funnel_definitions(stages).items():
        reach = [0] * len(defs)
        for seq in seqs:
            k = 0
            for e in seq:
                if k < len(defs) and e == defs[k][1]:
                    reach[k] += 1
                    k += 1
        for (no, _), want in zip(defs, reach):
            assert got[(name, no)] == want


@pytest.mark.parametrize("part", [10_000, 3])
def test_funnel_reach_across_parts_of_long_sessions(spark, monkeypatch, part):
    """Invented sessions; one funnel repeats a name, and one is never begun."""
    monkeypatch.setattr(funnels, "PART", part)
    rng = random.Random(part)
    paths = [[rng.choice("abcdx") for _ in range(rng.randint(1, 25))] for _ in range(40)]
    rows = [(i * 100 + j, f"d{i}", 1, name, f"2024-10-31 10:{j:02}:00") for i, path in enumerate(paths) for j, name in enumerate(path)]
    defined = {"loop": ["a", "b", "a", "a", "c"], "short": ["d"], "never": ["y", "a"]}
    stages = spark.createDataFrame([(f, i + 1, e) for f, names in defined.items() for i, e in enumerate(names)],
                                   "funnel_name string, stage_no int, event_name string")
    want = []
    for funnel, names in defined.items():
        passed = []
        for path in paths:
            n = 0
            for name in path:
                n += n < len(names) and names[n] == name
            passed.append(n)
        want += [(funnel, i + 1, name, sum(n > i for n in passed)) for i, name in enumerate(names)]
    sessions = sessionize(clean_frame(spark, rows), 12)
    assert sorted(map(tuple, funnels.funnel_stage_reach(sessions, stages).collect())) == sorted(want)
    assert funnels.funnel_stage_reach(sessions, stages.limit(0)).count() == 0


def test_chains_on_a_small_walk(spark):
    # Made-up sessions: a -> b -> purchase, a -> exit, b -> a -> exit.
    rows = [(1, "d1", 1, "a", "2024-10-31 10:00:00"), (2, "d1", 1, "b", "2024-10-31 10:01:00"),
            (3, "d1", 1, "purchase", "2024-10-31 10:02:00"), (4, "d2", 1, "a", "2024-10-31 10:00:00"),
            (5, "d3", 1, "b", "2024-10-31 10:00:00"), (6, "d3", 1, "a", "2024-10-31 10:01:00")]
    s = sessionize(clean_frame(spark, rows), 12)
    prob = {r.event_name: r.probability for r in chains.purchase_probability(s).collect()}
    # From a: to b or exit (1/3 b, 2/3 exit); from b: purchase or a (1/2 each).
    pa = (1 / 3) * 0.5 / (1 - (1 / 3) * 0.5)
    assert prob["purchase"] == pytest.approx(1.0)
    assert prob["a"] == pytest.approx(pa)
    assert prob["b"] == pytest.approx(0.5 + 0.5 * pa)
    steps = {r.event_name: r.expected_steps for r in chains.expected_steps_to_purchase(s).collect()}
    ta = (1 + 1 / 3) / (1 - 1 / 6)
    assert steps["a"] == pytest.approx(ta)
    assert steps["b"] == pytest.approx(1 + 0.5 * ta)
    ranks = {r.event_name: r.rank for r in chains.node_rank(s).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    n, r = 3, np.full(3, 1 / 3)
    names = ["a", "b", "purchase"]
    w = np.array([[0, 1, 0], [1, 0, 1], [0, 0, 0]], float)
    for _ in range(500):
        out = w.sum(axis=1)
        spread = sum(r[i] for i in range(n) if out[i] == 0) / n
        r = 0.15 / n + 0.85 * (np.array([sum(r[i] * w[i, j] / out[i] for i in range(n) if out[i] > 0)
                                         for j in range(n)]) + spread)
    for i, name in enumerate(names):
        assert ranks[name] == pytest.approx(r[i], abs=1e-9)


def test_an_event_named_exit_does_not_end_a_session(spark):
    walk = [(i, "d", 1, name, f"2024-10-31 10:0{i}:00") for i, name in enumerate(["a", "exit", "purchase"])]
    s = sessionize(clean_frame(spark, walk), 12)
    prob = {r.event_name: r.probability for r in chains.purchase_probability(s).collect()}
    steps = {r.event_name: r.expected_steps for r in chains.expected_steps_to_purchase(s).collect()}
    assert prob == pytest.approx({"a": 1.0, "exit": 1.0, "purchase": 1.0})
    assert steps == pytest.approx({"a": 2.0, "exit": 1.0, "purchase": 0.0})


def test_chart_tables_round_trip(spark, sample_sessions):
    edges = path_flows(sample_sessions, FlowSettings())
    nodes = flow_nodes(edges)
    links = flow_links(edges, nodes)
    folder = tempfile.mkdtemp(prefix="run-chart-", dir="/tmp")
    for name, df in (("nodes", nodes), ("links", links)):
        df.write.parquet(os.path.join(folder, name))
        back = spark.read.parquet(os.path.join(folder, name))
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    rows = nodes.orderBy("node_id").collect()
    assert [r.node_id for r in rows] == list(range(len(rows)))
    assert [(r.step, r.name) for r in rows] == sorted((r.step, r.name) for r in rows)
    assert all(r.value == max(r.inflow, r.outflow) for r in rows)
    assert links.count() == edges.count()


def test_runs_equal_single_reports(spark, sf001):
    valid, rejected = jobs.run_settings(spark.read.parquet(os.path.join(sf001, "report_runs.parquet")),
                                        spark.read.parquet(os.path.join(sf001, "funnel_stages.parquet")))
    assert rejected.count() >= 1
    got = jobs.flows_from_run_table(spark, sf001)
    clean = jobs.load_clean(spark, sf001)
    for v in valid[:4] + valid[-2:]:
        want = path_flows(sessionize(clean, v["gap"]), v["settings"])
        mine = got.where(F.col("run_id") == v["run_id"]).select("source", "target", "cnt")
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, want.collect()))


def test_compare_periods(spark, sf001):
    got = jobs.flows_compare_periods(spark, sf001).collect()
    assert all(r.diff == r.cnt_b - r.cnt_a for r in got)
    s = jobs.load_sessions(spark, sf001)
    a = {(r.source, r.target): r.cnt for r in path_flows(
        s, FlowSettings(lower="2024-10-20", upper="2024-10-28", mode="delete", lanes=False)).collect()}
    assert {(r.source, r.target): r.cnt_a for r in got if r.cnt_a} == a


def test_models_beat_baselines(sample_sessions, spark, sf001):
    m = models.next_event_model(sample_sessions)
    acc = models.next_event_accuracy(sample_sessions, m).first()
    assert acc.accuracy > acc.baseline
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = jobs.purchase_propensity_model(spark, sf001)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.where("held_out and not bought_early"))
    assert auc > 0.55
    clusters = models.session_clusters(sample_sessions)
    assert clusters.count() == sample_sessions.select("device_id", "session_id", "session").distinct().count()
    assert clusters.select(F.min("cluster"), F.max("cluster")).first() == (0, 5)


def test_models_of_no_sessions_are_empty(sample_sessions, spark):
    devices, none = spark.createDataFrame([("d", "x")], "device_id string, os_name string"), sample_sessions.limit(0)
    for report, rows in ((lambda s: models.purchase_propensity(s, devices), sample_sessions), (models.session_clusters, sample_sessions)):
        assert report(none).count() == 0 and report(none).dtypes == report(rows).dtypes


def test_models_use_every_name_context_and_session(spark):
    rows = [(f"d{i}", 1, 1, j + 1, name) for i in range(60)
            for j, name in enumerate([f"page_{i}", "purchase" if i % 3 == 0 else "search", "search", "purchase" if i % 2 else "end"])]
    made = spark.createDataFrame(rows, "device_id string, session_id long, session long, seq long, event_name string")
    vectors = models.name_vectors(made).select("names").collect()
    assert len(vectors[0][0]) == 63 and all(v[0].toArray().sum() == 4 for v in vectors)
    model = models.next_event_model(made)
    trained = made.where(~models.held_out() & (F.col("seq") == 1)).count()
    assert model.where("prev1 like 'page%' and prev2 = '^' and support = 1").count() == trained
    devices = spark.createDataFrame([("d1", "x"), ("d2", "y")], "device_id string, os_name string")
    scored = {r.device_id: r for r in models.purchase_propensity(made, devices).collect()}
    assert len(scored) == 60 and all(scored[f"d{i}"].bought_early == (i % 3 == 0) for i in range(60))
    assert all((r.score == 1) == r.bought_early for r in scored.values())


def test_models_build_the_features_of_a_session_once(spark, monkeypatch):
    """Invented rows; the learners and the scores read what was built for the first of them."""
    rows = [(f"d{i}", 1, 1, j + 1, name) for i in range(60) for j, name in enumerate(["page", "ab"[i % 2], "search", "purchase" if i % 3 else "end"])]
    made = spark.createDataFrame(rows, "device_id string, session_id long, session long, seq long, event_name string")
    devices = spark.createDataFrame([("d1", "x")], "device_id string, os_name string")
    built, vectors = spark.sparkContext.accumulator(0), models.name_vectors

    def count(n):
        built.add(1)
        return n

    counted = F.udf(count, "long").asNondeterministic()
    monkeypatch.setattr(models, "name_vectors", lambda *args, **kwargs: vectors(*args, **kwargs).withColumn("n_events", counted("n_events")))
    for n, report in enumerate((models.session_clusters, lambda s: models.purchase_propensity(s, devices)), 1):
        assert len(report(made).collect()) == 60 and built.value == 60 * n


def exact_chains(sessions):
    """Probabilities, steps and ranks by a dense solve."""
    counts = chains.name_transitions(sessions).collect()
    names = sorted({r["src"] for r in counts})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    moves, left = np.zeros((n, n)), np.zeros(n)
    for src, dst, cnt in counts:
        left[at[src]] += cnt
        if dst is not None:
            moves[at[src], at[dst]] += cnt
    bought, inner = np.array([name == "purchase" for name in names]), moves.sum(axis=1)
    walk = np.eye(n) - np.where(bought[:, None], 0, moves / left[:, None])
    spread = np.where(inner[:, None] > 0, moves / np.maximum(inner, 1)[:, None], 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * spread.T, np.full(n, 0.15 / n))
    return names, np.linalg.solve(walk, bought.astype(float)), np.linalg.solve(walk, (~bought).astype(float)), rank


CHAINS = (chains.purchase_probability, chains.expected_steps_to_purchase, chains.node_rank)


def test_chains_of_the_sample_equal_a_dense_solve(sample_sessions):
    names, *exact = exact_chains(sample_sessions)
    for report, want in zip(CHAINS, exact):
        assert {r[0]: r[1] for r in report(sample_sessions).collect()} == pytest.approx(dict(zip(names, want)), rel=1e-8, abs=1e-10)


def test_chains_of_very_long_sessions(spark):
    """Invented sessions of 30,000 rows, so that walks last as long; no rows give no result."""
    names = F.element_at(F.array(*map(F.lit, "abcdef")), (F.pmod(F.xxhash64("id"), F.lit(6)) + 1).cast("int"))
    rows = spark.range(90_000).select(
        F.floor(F.col("id") / 30_000).cast("string").alias("device_id"), F.lit(1).cast("long").alias("session_id"),
        F.lit(1).cast("long").alias("session"), (F.col("id") % 30_000).cast("int").alias("step"),
        F.when(F.col("id") == 59_999, "purchase").otherwise(names).alias("event_name"))
    known, *exact = exact_chains(rows)
    assert exact[1].max() > 20_000
    for report, want in zip(CHAINS, exact):
        assert {r[0]: r[1] for r in report(rows).collect()} == pytest.approx(dict(zip(known, want)), rel=1e-7)
        assert report(rows.limit(0)).count() == 0
