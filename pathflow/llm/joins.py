"""Joining large tables with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each, so some tens of MB at most.
SMALL = 1_000_000


def measured(df: DataFrame, rows: int = SMALL) -> DataFrame:
    """``df``, stored and counted: sent to every task up to ``rows`` rows, else left to a shuffled join."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= rows else df
