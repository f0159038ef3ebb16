"""Hour-boundary arithmetic used to measure inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_index(ts: Column | str) -> Column:
    """Whole hours from 1970-01-01 00:00 to the start of the hour holding ``ts``.

    The gap between two events is the difference of their hour indexes, i.e. the
    number of hour boundaries crossed: 00:59 to 13:00 is 13 while 00:00 to 12:59
    is 12.  The value is computed from the wall-clock date and hour, so it never
    depends on the session time zone and is correct before 1970 as well.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 24 + F.hour(ts).cast("bigint")
