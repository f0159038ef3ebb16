"""Clickstream path analysis on Spark.

The library turns a table of app events into sessions, applies a reporting-period
policy, counts step-to-step transitions and derives the edge, node and link tables
behind a flow (Sankey) diagram.  Every operator is a plain function from
DataFrame to DataFrame built from Spark's own expressions, windows, joins and
aggregations, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  column expressions: time parsing, hour gaps, periods, labels.
* ``sources``    readers, validation, de-duplication and table writers.
* ``operators``  sessionization, period policies, paths, transitions, edges, chart tables.
* ``plans``      whole reports composed from the operators.
* ``streaming``  incremental versions of the ingestion and daily reports.
"""

from pathflow.plans.flows import FlowSettings, path_flows

__all__ = ["FlowSettings", "path_flows"]
