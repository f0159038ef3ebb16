"""Most frequent session paths.

A path is a session's event names in order.  Building the name array of every
session would put each whole session into one task (a collect), and one
automated session can be enormous.  Paths are therefore first identified by a
fingerprint that is an ordinary aggregate: three independent 31-bit hashes of
``(position, name)``, summed over the session, plus the length.  Sums combine
on the map side, and equal paths give equal fingerprints; unequal paths collide
with negligible probability (about 2^-93 per pair).

Counting sessions per fingerprint is a second aggregate.  Only the fingerprints
that can reach the report (the top ``k`` counts and everything tied with the
k-th, or the frequent ones) have their arrays built, each from one
representative session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.operators.policies import PATH_KEY

_SALTS = (1, 2, 3)


def _part(salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), F.col("seq"), F.col("name")), F.lit(2147483647))


def fingerprints(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One fingerprint per path from rows ``key..., seq, name`` (``seq`` = position from 1)."""
    key = list(key or PATH_KEY)
    return rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(_part(s)).alias(f"h{s}") for s in _SALTS])


def path_counts(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Sessions per distinct path, with one representative session of each."""
    key = list(key or PATH_KEY)
    fp = fingerprints(rows, key)
    return fp.groupBy("n", *[f"h{s}" for s in _SALTS]).agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct(*key)).alias("rep"))


def _with_arrays(counts: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    reps = counts.select(*[F.col("rep." + c).alias(c) for c in key], "count")
    rep_rows = rows.join(reps.select(*key), key, "left_semi")
    arrays = rep_rows.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("seq", "name"))).alias("a"))
    return arrays.join(reps, key, "inner").select(
        F.transform("a", lambda x: x["name"]).alias("path"), "count")


def top_paths(rows: DataFrame, k: int = 20, key: list[str] | None = None,
              count_name: str = "sessions") -> DataFrame:
    """The ``k`` most frequent paths: ``rank, path, <count_name>``.

    Ties on the count are broken by the path, element-wise by code point with a
    prefix first.
    """
    key = list(key or PATH_KEY)
    counts = path_counts(rows, key)
    kth = counts.select("count").orderBy(F.desc("count")).limit(k).agg(F.min("count")).scalar()
    candidates = counts.where(F.col("count") >= kth)
    ranked = _with_arrays(candidates, rows, key).orderBy(F.desc("count"), "path").limit(k)
    w = Window.orderBy(F.desc("count"), "path")
    return ranked.select(F.row_number().over(w).alias("rank"), "path",
                         F.col("count").cast("bigint").alias(count_name))


def frequent_paths(rows: DataFrame, min_share: float, key: list[str] | None = None,
                   count_name: str = "sessions") -> DataFrame:
    """Every path followed by at least ``min_share`` of all paths, with its count."""
    key = list(key or PATH_KEY)
    counts = path_counts(rows, key)
    total = counts.select(F.sum("count")).scalar()
    frequent = counts.where(F.col("count") >= F.lit(min_share) * total)
    return _with_arrays(frequent, rows, key).select(
        "path", F.col("count").cast("double").alias(count_name)).orderBy(F.desc(count_name), "path")


def session_rows(sessions: DataFrame) -> DataFrame:
    """Path rows of whole sessions."""
    return sessions.select(*PATH_KEY, "seq", F.col("event_name").alias("name"))


def rows_to_first_purchase(sessions: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Rows of purchasing sessions from the first step up to and including the first purchase."""
    first = (sessions.where(F.col("event_name") == purchase).groupBy(*PATH_KEY)
             .agg(F.min("seq").alias("buy_seq")))
    return (session_rows(sessions).join(first, PATH_KEY, "inner")
            .where(F.col("seq") <= F.col("buy_seq")).drop("buy_seq"))


def first_session_rows(sessions: DataFrame, depth: int = 10) -> DataFrame:
    """The first ``depth`` rows of each device's first session.

    The first session holds the device's earliest event (ties: smaller
    ``session_id``, then smaller ``session``).  It is found with a per-device
    ``min`` and its rows by an equi-join, so no device is gathered into one group.
    """
    first = sessions.groupBy("device_id").agg(
        F.min(F.struct("event_time", "session_id", "session")).alias("f"))
    keys = first.select("device_id", F.col("f.session_id").alias("session_id"),
                        F.col("f.session").alias("session"))
    rows = session_rows(sessions.where(F.col("seq") <= depth))
    return rows.join(keys, PATH_KEY, "left_semi")
