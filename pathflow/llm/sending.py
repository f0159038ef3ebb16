"""Sending Python objects to workers that can't import this package."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class WithClass:
    """Pickles as the object that it holds, whose class travels along."""

    def __init__(self, held: Any):
        self.held = held

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.held),)


def to_workers(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value``, which must be of bounded size; tasks find it under ``.value``.

    A worker process loads it once, so tasks that it runs in turn also share what they add to it.
    """
    return spark.sparkContext.broadcast(WithClass(value))
