"""Event sequences that recur across sessions, wherever in a session they stand.

A sequence can only be common if both of its parts without the first and without the last
name are.  So common sequences grow by one name at a time: those of length n are joined
where they follow each other by one step, which gives all candidates of length n + 1.
Every join is on session and step, so a very long session is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathflow.operators.policies import PATH_KEY
from pathflow.sources.sinks import stored


def common_subpaths(sessions: DataFrame, percent: float = 1) -> DataFrame:
    """``path, sessions, share`` of every run of two or more names in at least ``percent`` of sessions.

    A run must occur in two sessions at least, and each session counts once.  There is no
    limit to its length.  No sessions, or no common run, give an empty result.
    """
    spark = sessions.sparkSession
    total = sessions.where("new_session").count()
    enough = (F.col("sessions") * 100 >= percent * total) & (F.col("sessions") >= 2)

    def common(spots: DataFrame, *parts: str) -> DataFrame:
        once = spots.select(*PATH_KEY, *parts).distinct()
        return once.groupBy(*parts).agg(F.count(F.lit(1)).alias("sessions")).where(enough)

    names = stored(common(sessions, "event_name").select(
        "event_name", F.array("event_name").alias("path"), F.monotonically_increasing_id().alias("id")))
    # Where each common sequence stands; a spot knows it by its id.
    spots = sessions.join(names, "event_name").select(*PATH_KEY, "step", "id")
    shorter, found = names.select("id", "path"), []
    while True:
        after = spots.select(*PATH_KEY, (F.col("step") - 1).alias("step"), F.col("id").alias("next"))
        pairs = stored(spots.join(after, [*PATH_KEY, "step"]))
        ends = shorter.select(F.col("id").alias("next"), F.element_at("path", -1).alias("name"))
        longer = stored(common(pairs, "id", "next").join(shorter, "id").join(ends, "next").select(
            F.col("id").alias("start"), "next", F.concat("path", F.array("name")).alias("path"), "sessions",
            F.monotonically_increasing_id().alias("id")))
        if longer.isEmpty():
            break
        found.append(longer.select("path", "sessions", (F.col("sessions") / total).alias("share")))
        spots = pairs.withColumnRenamed("id", "start").join(longer, ["start", "next"]).select(*PATH_KEY, "step", "id")
        shorter = longer.select("id", "path")
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame(
        [], "path array<string>, sessions bigint, share double")
