"""Parsing of event times exported as text in mixed formats.

App analytics exports carry the event time as a string whose layout depends on
the SDK version and the export path.  ``parse_event_time`` turns the accepted
layouts into a ``TIMESTAMP_NTZ`` wall-clock value in UTC and returns NULL for
anything else, so validation can quarantine the row instead of failing the job.

Everything is built from ``rlike``, ``substring`` and
``try_make_timestamp_ntz``: the work stays inside Spark's generated code and no
session time zone is ever consulted, so results do not depend on
``spark.sql.session.timeZone``.

Accepted layouts (others are rejected):

* ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss``, each with an optional
  fraction and an optional offset (``+HH:MM``, ``-HH:MM`` or ``Z``)
* ``yyyy-MM-dd``
* ``dd.MM.yyyy HH:mm:ss`` and ``dd/MM/yyyy HH:mm:ss``
* ``yyyyMMddHHmmss`` (14 digits)
* Unix seconds (9 or 10 digits)
* ``EEE, d MMM yyyy HH:mm:ss GMT``

Offsets, Unix seconds and GMT are converted to UTC; the other layouts are taken
as written.  Impossible calendar dates and clock times are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of the accepted layouts, as Java regular expressions.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})([T ])(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?\z"
)
DATE_ONLY_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
DAY_FIRST_PATTERN = r"^(\d{2})([./])(\d{2})\2(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"
UNIX_SECONDS_PATTERN = r"^\d{9,10}\z"
RFC_GMT_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT\z"
)

# English month abbreviations in calendar order, as used by RFC 822 dates.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday abbreviations, Monday first (ISO day-of-week order).
WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Names of the text forms reported by ``time_form``, in matching order.
TIME_FORMS = ["null", "iso_space", "iso_t", "iso_offset", "iso_fraction", "date_only",
              "dotted", "slashed", "compact14", "unix_seconds", "rfc_gmt", "unreadable"]


def _ext(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def _int(c: Column) -> Column:
    return c.cast("int")


def _month_number(abbrev: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    return F.element_at(months, abbrev)


def _weekday_number(abbrev: Column) -> Column:
    days = F.create_map(*[x for i, d in enumerate(WEEKDAY_ABBREVIATIONS)
                          for x in (F.lit(d), F.lit(i + 1))])
    return F.element_at(days, abbrev)


def _wall_clock(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column,
                frac: Column | None = None) -> Column:
    """A wall-clock timestamp, or NULL for an impossible date or clock time."""
    if frac is None:
        secs = s.cast("decimal(16,6)")
    else:
        six = F.substring(F.concat(frac, F.lit("000000")), 1, 6)
        secs = F.concat(s, F.lit("."), six).cast("decimal(16,6)")
    valid_clock = (_int(h) <= 23) & (_int(mi) <= 59) & (_int(s) <= 59)
    return F.when(valid_clock, F.try_make_timestamp_ntz(_int(y), _int(mo), _int(d),
                                                        _int(h), _int(mi), secs))


def _sub(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length)


def parse_event_time(s: Column | str) -> Column:
    """Parse an event time held as text into a UTC wall-clock ``TIMESTAMP_NTZ``.

    Returns NULL when the text is NULL, has none of the accepted layouts, or
    names an impossible date or time.  One anchored ``rlike`` decides the
    layout; fields are then cut out by position, so the common layouts cost a
    single regular-expression match per row.
    """
    s = F.col(s) if isinstance(s, str) else s

    # ISO date-time: fields by position; an optional fraction and offset follow position 19.
    tail = s.substr(F.lit(20), F.length(s))
    frac = F.regexp_extract(tail, r"^\.(\d{1,9})", 1)
    iso_local = _wall_clock(_sub(s, 1, 4), _sub(s, 6, 2), _sub(s, 9, 2), _sub(s, 12, 2),
                            _sub(s, 15, 2), _sub(s, 18, 2),
                            F.when(frac != "", frac).otherwise(F.lit("0")))
    offset = F.regexp_extract(tail, r"([+-]\d{2}:\d{2})\z", 1)
    off_h = _int(_sub(offset, 2, 2))
    off_m = _int(_sub(offset, 5, 2))
    off_minutes = F.when(_sub(offset, 1, 1) == "-", -(off_h * 60 + off_m)).otherwise(off_h * 60 + off_m)
    iso_offset = F.when((off_h <= 18) & (off_m <= 59),
                        F.timestamp_add("MINUTE", -off_minutes, iso_local))
    iso = (F.when(F.length(s) == 19, iso_local)
           .when(s.endswith("Z"), iso_local)
           .when(offset != "", iso_offset)
           .otherwise(iso_local))

    date_only = F.try_make_timestamp_ntz(
        _int(_sub(s, 1, 4)), _int(_sub(s, 6, 2)), _int(_sub(s, 9, 2)), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(16,6)"))

    day_first = _wall_clock(_sub(s, 7, 4), _sub(s, 4, 2), _sub(s, 1, 2), _sub(s, 12, 2),
                            _sub(s, 15, 2), _sub(s, 18, 2))

    compact = _wall_clock(_sub(s, 1, 4), _sub(s, 5, 2), _sub(s, 7, 2), _sub(s, 9, 2),
                          _sub(s, 11, 2), _sub(s, 13, 2))

    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    unix = F.timestamp_add("SECOND", s.cast("bigint"), epoch)

    rfc_local = _wall_clock(_ext(s, RFC_GMT_PATTERN, 4),
                            _month_number(_ext(s, RFC_GMT_PATTERN, 3)),
                            _ext(s, RFC_GMT_PATTERN, 2), _ext(s, RFC_GMT_PATTERN, 5),
                            _ext(s, RFC_GMT_PATTERN, 6), _ext(s, RFC_GMT_PATTERN, 7))
    # The weekday must agree with the date; dayofweek counts Sunday as 1.
    iso_weekday = ((F.dayofweek(rfc_local) + 5) % 7) + 1
    rfc = F.when(iso_weekday == _weekday_number(_sub(s, 1, 3)), rfc_local)

    return (F.when(s.rlike(ISO_PATTERN), iso)
            .when(s.rlike(DATE_ONLY_PATTERN), date_only)
            .when(s.rlike(DAY_FIRST_PATTERN), day_first)
            .when(s.rlike(COMPACT_PATTERN), compact)
            .when(s.rlike(UNIX_SECONDS_PATTERN), unix)
            .when(s.rlike(RFC_GMT_PATTERN), rfc))


def time_form(s: Column | str) -> Column:
    """Name the text form of an event time, by shape only.

    ``iso_offset`` is an ISO date-time with an offset or ``Z``; ``iso_fraction``
    one with a fraction and no offset.  Use ``parse_event_time`` to decide
    whether a value of a known shape is also a valid time.
    """
    s = F.col(s) if isinstance(s, str) else s
    frac = r"\.\d+"
    return (F.when(s.isNull(), F.lit("null"))
            .when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), F.lit("iso_space"))
            .when(s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"), F.lit("iso_t"))
            .when(s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(" + frac + r")?(Z|[+-]\d{2}:\d{2})\z"),
                  F.lit("iso_offset"))
            .when(s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}" + frac + r"\z"), F.lit("iso_fraction"))
            .when(s.rlike(DATE_ONLY_PATTERN), F.lit("date_only"))
            .when(s.rlike(r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}\z"), F.lit("dotted"))
            .when(s.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"), F.lit("slashed"))
            .when(s.rlike(COMPACT_PATTERN), F.lit("compact14"))
            .when(s.rlike(UNIX_SECONDS_PATTERN), F.lit("unix_seconds"))
            .when(s.rlike(RFC_GMT_PATTERN), F.lit("rfc_gmt"))
            .otherwise(F.lit("unreadable")))
