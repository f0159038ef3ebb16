"""Models over sessions: next-event prediction, purchase propensity, behaviour clusters.

Features are built with aggregates and joins (no session is gathered into one
group: only the first few rows of a session, or per-name counts, are used) and
the learners are Spark ML estimators, trained on the cluster.  Sessions are
split into training and held-out parts by a hash of their key, so the split is
stable from run to run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathflow.operators.policies import PATH_KEY
from pathflow.sources.sinks import checkpoint_dir

PURCHASE = "purchase"


def held_out(share: float = 0.2):
    """True for sessions in the held-out part (a stable hash of the session key)."""
    return F.pmod(F.xxhash64(*PATH_KEY), F.lit(1000)) < int(share * 1000)


# ---------------------------------------------------------------- next event

def next_event_examples(sessions: DataFrame) -> DataFrame:
    """One example per row after the first of a session: the two previous names and the name."""
    rows = sessions.select(*PATH_KEY, "seq", "event_name")
    prev1 = rows.select(*PATH_KEY, (F.col("seq") + 1).alias("seq"), F.col("event_name").alias("prev1"))
    prev2 = rows.select(*PATH_KEY, (F.col("seq") + 2).alias("seq"), F.col("event_name").alias("prev2"))
    return (rows.where(F.col("seq") >= 2)
            .join(prev1, PATH_KEY + ["seq"], "inner")
            .join(prev2, PATH_KEY + ["seq"], "left")
            .withColumn("prev2", F.coalesce("prev2", F.lit("^")))
            .withColumn("held_out", held_out()))


def _best(counts: DataFrame, context: list[str]) -> DataFrame:
    totals = counts.groupBy(*context).agg(F.sum("n").alias("support"))
    w = Window.partitionBy(*context).orderBy(F.desc("n"), "event_name")
    top = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    return top.join(totals, context).select(
        *context, F.col("event_name").alias("predicted"), (F.col("n") / F.col("support")).alias("probability"),
        "support")


def next_event_model(sessions: DataFrame) -> DataFrame:
    """Next-name predictor from the two previous names, backing off to the previous name.

    Rows: ``prev2, prev1, predicted, probability, support, order``; ``order`` 2
    rows use both names (``prev2 = '^'`` at a session's second row), order 1
    rows only ``prev1`` (``prev2`` NULL).  Every context seen is there; ``support`` tells
    how often.  Trained on the non-held-out sessions.
    """
    train = next_event_examples(sessions).where(~F.col("held_out"))
    two = _best(train.groupBy("prev2", "prev1", "event_name").agg(F.count(F.lit(1)).alias("n")),
                ["prev2", "prev1"]).withColumn("order", F.lit(2))
    one = _best(train.groupBy("prev1", "event_name").agg(F.count(F.lit(1)).alias("n")), ["prev1"]) \
        .withColumn("prev2", F.lit(None).cast("string")).withColumn("order", F.lit(1))
    return two.unionByName(one).select("prev2", "prev1", "predicted", "probability", "support", "order")


def next_event_accuracy(sessions: DataFrame, model: DataFrame, min_support: int = 3) -> DataFrame:
    """Held-out accuracy of the model and of always predicting the most common name.

    Contexts of two names seen less than ``min_support`` times back off to one name.
    """
    test = next_event_examples(sessions).where(F.col("held_out"))
    two = model.where((F.col("order") == 2) & (F.col("support") >= min_support)).select("prev2", "prev1", F.col("predicted").alias("p2"))
    one = model.where(F.col("order") == 1).select("prev1", F.col("predicted").alias("p1"))
    scored = test.join(two, ["prev2", "prev1"], "left").join(one, ["prev1"], "left")
    common = (next_event_examples(sessions).where(~F.col("held_out")).groupBy("event_name").count()
              .orderBy(F.desc("count"), "event_name").limit(1).select("event_name").scalar())
    guess = F.coalesce("p2", "p1", common)
    return scored.agg(F.avg((guess == F.col("event_name")).cast("double")).alias("accuracy"),
                      F.avg((F.col("event_name") == common).cast("double")).alias("baseline"),
                      F.count(F.lit(1)).alias("examples"))


# ---------------------------------------------------------------- purchase propensity

def first_event_features(sessions: DataFrame, k: int = 3) -> DataFrame:
    """Per session: name counts among its first ``k`` rows, their number, and the label.

    ``label`` is 1 for sessions that purchase at all, ``bought_early`` tells whether they
    do so within those rows.
    """
    bought = F.col("event_name") == PURCHASE
    label = sessions.groupBy(*PATH_KEY).agg(
        F.max(bought.cast("double")).alias("label"), F.max(bought & (F.col("seq") <= k)).alias("bought_early"))
    return name_vectors(sessions, F.col("seq") <= k).withColumnRenamed("n_events", "head_rows").join(label, PATH_KEY)


def name_vectors(sessions: DataFrame, rows: Column | None = None, shares: bool = False) -> DataFrame:
    """Per session: ``names``, a sparse vector with the count (or share) of every event name, and ``n_events``.

    Only ``rows`` count, if given.  Names are exact and case-sensitive.
    """
    index = StringIndexer(inputCol="event_name", outputCol="_name").fit(sessions)
    size = len(index.labels)
    counts = (index.transform(sessions if rows is None else sessions.where(rows))
              .groupBy(*PATH_KEY, F.col("_name").cast("int").alias("_name")).agg(F.count(F.lit(1)).alias("_n")))
    vector = F.udf(lambda pairs, total: Vectors.sparse(size, [(i, n / total) for i, n in pairs]), VectorUDT())
    found = counts.groupBy(*PATH_KEY).agg(F.sort_array(F.collect_list(F.struct("_name", "_n"))).alias("_pairs"),
                                          F.sum("_n").alias("n_events"))
    return found.select(*PATH_KEY, vector("_pairs", F.col("n_events") if shares else F.lit(1)).alias("names"), "n_events")


def purchase_propensity(sessions: DataFrame, devices_now: DataFrame, k: int = 3) -> DataFrame:
    """Chance that a session purchases, from its first ``k`` events and the device's OS.

    Sessions that buy within their first ``k`` events have score 1 and ``bought_early``;
    the model doesn't learn from them.  Rows: ``device_id, session_id, session, score,
    label, held_out, bought_early``, one for every session.
    """
    if sessions.isEmpty():
        return sessions.sparkSession.createDataFrame(
            [], "device_id string, session_id long, session long, score double, label double, held_out boolean, bought_early boolean")
    checkpoint_dir(sessions.sparkSession)
    feats = first_event_features(sessions, k).join(
        devices_now.select("device_id", "os_name"), "device_id", "left") \
        .withColumn("os_name", F.coalesce("os_name", F.lit("unknown"))) \
        .withColumn("held_out", held_out())
    feats = feats.checkpoint()  # every stage below reads them
    os_index = StringIndexer(inputCol="os_name", outputCol="os_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["names", "head_rows", "os_idx"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[os_index, assembler, lr]).fit(feats.where(~F.col("held_out") & ~F.col("bought_early")))
    score = F.when(F.col("bought_early"), 1.0).otherwise(vector_to_array("probability")[1])
    return model.transform(feats).select(*PATH_KEY, score.alias("score"), "label", "held_out", "bought_early")


# ---------------------------------------------------------------- clusters

def session_clusters(sessions: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Behaviour clusters of sessions (k-means on the shares of all names and log length).

    Rows: ``device_id, session_id, session, cluster, n_events``.
    """
    if sessions.isEmpty():
        return sessions.sparkSession.createDataFrame(
            [], "device_id string, session_id long, session long, cluster int, n_events long")
    checkpoint_dir(sessions.sparkSession)
    feats = name_vectors(sessions, shares=True).withColumn("log_n", F.log1p("n_events"))
    feats = feats.checkpoint()  # every stage below reads them
    assembler = VectorAssembler(inputCols=["names", "log_n"], outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, km]).fit(feats)
    return model.transform(feats).select(*PATH_KEY, F.col("cluster").cast("int"), "n_events")
