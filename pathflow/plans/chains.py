"""Markov-chain views of the transition graph between event names.

Transition counts are computed on the cluster: consecutive rows of a session
are paired by an equi-join on ``(device_id, session_id, step + 1)`` (a join,
not a window, so adaptive execution can split a hot journey), and the pairs are
aggregated by ``(from, to)`` name.  Each report is then the solution of sparse linear
equations with one unknown per name, found on the cluster at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathflow.sources.sinks import stored

PURCHASE = "purchase"
# The equations count as solved when what is left of them is this small beside their constants.
TOLERANCE = 1e-13
PATIENCE = 50  # steps without progress before the solver gives up


def name_transitions(sessions: DataFrame, with_exit: bool = True) -> DataFrame:
    """Counts ``src, dst, cnt`` of consecutive rows in a session; ``dst`` is NULL after the last row."""
    a = sessions.select("device_id", "session_id", "session", "step", F.col("event_name").alias("src"))
    b = sessions.select("device_id", "session_id", F.col("session").alias("b_session"),
                        (F.col("step") - 1).alias("step"), F.col("event_name").alias("dst"))
    pairs = a.join(b, ["device_id", "session_id", "step"], "left_outer")
    # A row whose next step opens another session ends its own session.
    dst = F.when(F.col("b_session") == F.col("session"), F.col("dst")).otherwise(F.lit(None))
    out = pairs.select("src", dst.alias("dst"))
    if not with_exit:
        out = out.where(F.col("dst").isNotNull())
    return out.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("cnt"))


def _probabilities(trans: DataFrame) -> DataFrame:
    """``src, dst, p``: each transition's share of all transitions leaving ``src``."""
    out = trans.groupBy("src").agg(F.sum("cnt").alias("out"))
    return trans.join(out, "src").select("src", "dst", (F.col("cnt") / F.col("out")).alias("p"))


def key(name: str) -> Column:
    """The unknown that belongs to an event name; no name has the empty key."""
    return F.concat(F.lit("="), F.col(name))


def solve(weights: DataFrame, base: DataFrame) -> DataFrame:
    """``x, v`` with ``v(x) = b(x) + sum over y of a(x, y) v(y)``.

    ``weights`` holds ``x, y, a``, one row per non-zero entry, and ``base`` holds ``x, b``
    for every unknown.  The method is the stabilised biconjugate gradient one: two products
    with the weights a step, each a join and a ``groupBy``, and all vectors side by side in
    one table.  Its steps hardly grow with the length of walks, unlike those of plain
    iteration.  Every entry ``a(x, x)`` must be less than 1.
    """
    own = weights.where("x = y").select("x", F.col("a").alias("own"))
    scale = 1 - F.coalesce(F.col("own"), F.lit(0.0))
    cells = stored(weights.where("x <> y").join(own, "x", "left").select("x", "y", (F.col("a") / scale).alias("a")))
    b = (F.col("b") / scale).alias("r")
    zero = F.lit(0.0)
    vectors = base.join(own, "x", "left").select("x", zero.alias("value"), b, b.alias("first"), b.alias("p"))

    def product(vectors: DataFrame, of: str, name: str) -> DataFrame:
        """``vectors`` and ``name``: the left sides of the equations for the vector ``of``."""
        sums = cells.join(vectors.select(F.col("x").alias("y"), F.col(of).alias("at_y")), "y").groupBy("x").agg(
            F.sum(F.col("a") * F.col("at_y")).alias("sum"))
        return stored(vectors.join(sums, "x", "left").withColumn(name, F.col(of) - F.coalesce("sum", zero)).drop("sum"))

    def dots(vectors: DataFrame, *pairs: tuple[str, str]) -> list[float]:
        return [x or 0.0 for x in vectors.agg(*[F.sum(F.col(i) * F.col(j)) for i, j in pairs]).first()]

    constants, best, idle = None, float("inf"), 0
    while True:
        vectors = product(vectors, "p", "v")
        left, rho, along = dots(vectors, ("r", "r"), ("first", "r"), ("first", "v"))
        constants = left if constants is None else constants
        if left <= TOLERANCE ** 2 * constants:
            return vectors.select("x", F.col("value").alias("v"))
        best, idle = (left, 0) if left < best else (best, idle + 1)
        if idle > PATIENCE:
            raise ArithmeticError("the equations have no unique solution")
        if abs(along) <= 1e-30 * constants or abs(rho) <= 1e-16 * left:
            # The search has lost its direction; it starts again from here.
            vectors = vectors.select("x", "value", "r", F.col("r").alias("first"), F.col("r").alias("p"))
            continue
        alpha = rho / along
        vectors = product(vectors.withColumn("s", F.col("r") - alpha * F.col("v")), "s", "t")
        ts, tt, first_s, first_t = dots(vectors, ("t", "s"), ("t", "t"), ("first", "s"), ("first", "t"))
        omega = ts / tt if tt else 0.0
        beta = (first_s - omega * first_t) / rho * alpha / omega if omega else 0.0
        rest = F.col("s") - omega * F.col("t")
        vectors = vectors.select("x", (F.col("value") + alpha * F.col("p") + omega * F.col("s")).alias("value"), rest.alias("r"),
                                 "first", (rest + beta * (F.col("p") - omega * F.col("v"))).alias("p"))


def _named(solution: DataFrame, name: str, value: Column | None = None) -> DataFrame:
    return solution.where("x <> ''").select(
        F.expr("substring(x, 2)").alias("event_name"), (F.col("v") if value is None else value).alias(name)).orderBy("event_name")


def _walks(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names, and the weights of all moves that neither leave ``purchase`` nor end a session."""
    moves = _probabilities(name_transitions(sessions)).where((F.col("src") != PURCHASE) & F.col("dst").isNotNull())
    return sessions.select("event_name").distinct(), moves.select(key("src").alias("x"), key("dst").alias("y"), F.col("p").alias("a"))


def purchase_probability(sessions: DataFrame) -> DataFrame:
    """Chance that a walk from each event name reaches ``purchase`` before the session exits."""
    names, moves = _walks(sessions)
    base = names.select(key("event_name").alias("x"), (F.col("event_name") == PURCHASE).cast("double").alias("b"))
    return _named(solve(moves, base), "probability", F.when(F.col("x") == "=" + PURCHASE, 1.0).otherwise(
        F.least(F.greatest(F.col("v"), F.lit(0.0)), F.lit(1.0))))


def expected_steps_to_purchase(sessions: DataFrame) -> DataFrame:
    """Expected transitions from each event name until the walk reaches ``purchase`` or exits."""
    names, moves = _walks(sessions)
    base = names.select(key("event_name").alias("x"), (F.col("event_name") != PURCHASE).cast("double").alias("b"))
    return _named(solve(moves, base), "expected_steps", F.when(F.col("x") == "=" + PURCHASE, 0.0).otherwise(F.col("v")))


def node_rank(sessions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary weight of a damped walk over the name transition graph (PageRank).

    Nodes without outgoing edges spread their weight evenly over all nodes.  They pass it
    to one helper unknown, which passes it on to all, so that the equations stay sparse.
    """
    names = stored(sessions.select("event_name").distinct())
    n = max(names.count(), 1)
    p = stored(_probabilities(name_transitions(sessions, with_exit=False)))
    helper, every = F.lit(""), key("event_name")
    moves = p.select(key("dst").alias("x"), key("src").alias("y"), (F.col("p") * damping).alias("a"))
    ends = names.join(p.select(F.col("src").alias("event_name")).distinct(), "event_name", "left_anti")
    weights = moves.unionByName(ends.select(helper.alias("x"), every.alias("y"), F.lit(1.0).alias("a"))) \
        .unionByName(names.select(every.alias("x"), helper.alias("y"), F.lit(damping / n).alias("a")))
    base = names.select(every.alias("x"), F.lit((1 - damping) / n).alias("b")).unionByName(
        names.limit(1).select(helper.alias("x"), F.lit(0.0).alias("b")))
    solution = solve(weights, base)
    total = solution.where("x <> ''").agg(F.sum("v")).first()[0]
    return _named(solution, "rank", F.col("v") / F.lit(total))
