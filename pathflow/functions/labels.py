"""Node labels of the flow graph: ``<step>_<event name>``.

The step is the position in the path, so every edge goes from step k to k + 1
and the graph is a layered DAG even when users repeat events.  A label splits at
its first underscore, so event names may contain more underscores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(step: Column | str, name: Column | str) -> Column:
    step = F.col(step) if isinstance(step, str) else step
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(step.cast("string"), F.lit("_"), name)


def label_step(lab: Column | str) -> Column:
    """The integer step before the first underscore of a label."""
    lab = F.col(lab) if isinstance(lab, str) else lab
    return F.substring_index(lab, "_", 1).cast("int")


def label_name(lab: Column | str) -> Column:
    """The event name after the first underscore of a label."""
    lab = F.col(lab) if isinstance(lab, str) else lab
    return F.substring(lab, F.instr(lab, "_") + 1, 1 << 30)
