"""Date functions: batch day of a scheduler context and raw-layer path parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Context candidates in the order a scheduler run is dated by.
CONTEXT_CANDIDATES = ("logical_date", "data_interval_start", "execution_date", "ts", "ds")

# ISO-8601 date-time: date, 'T' or space, hh:mm[:ss[.fraction]], optional offset.
_ISO = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)


def _offset_zone(offset: Column) -> Column:
    """Offset text as a zone id accepted by ``convert_timezone``."""
    o = F.when((offset == "") | (offset == "Z"), F.lit("+00:00"))
    o = o.when(F.length(offset) == 3, F.concat(offset, F.lit(":00")))
    o = o.when(F.length(offset) == 5, F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2)))
    return o.otherwise(offset)


def batch_day(
    candidates: Sequence[Column | str],
    tz: Column | str | None = None,
    fallback: Column | str = "1900-01-01",
) -> Column:
    """Batch day ``YYYY-MM-DD`` from the first non-null of several timestamp texts.

    A text of ten characters, two of them ``-``, counts as a date already and
    is returned unchanged, even if it says something else. Otherwise
    the text is parsed as ISO-8601; without an offset it is UTC. With a time
    zone the instant is converted to it, else the written offset is kept. An
    unparsable first candidate, or none, gives ``fallback``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in candidates]
    first = F.coalesce(*cols).cast("string")
    fallback_col = F.lit(fallback) if isinstance(fallback, str) else fallback
    date_only = (F.length(first) == 10) & (F.length(F.replace(first, F.lit("-"), F.lit(""))) == 8)

    day = F.regexp_extract(first, _ISO, 1)
    hm = F.regexp_extract(first, _ISO, 2)
    sec = F.regexp_extract(first, _ISO, 3)
    offset = F.regexp_extract(first, _ISO, 5)
    wall = F.concat(day, F.lit(" "), hm, F.when(sec == "", F.lit(":00")).otherwise(F.substring(sec, 1, 3)))
    wall_ntz = F.try_to_timestamp(wall, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    parsed = first.rlike(_ISO) & wall_ntz.isNotNull()

    if tz is None:
        zoned_day = day
    else:
        tz_col = F.col(tz) if isinstance(tz, str) else tz
        shifted = F.convert_timezone(_offset_zone(offset), tz_col, wall_ntz)
        zoned_day = F.when(tz_col.isNull(), day).otherwise(F.date_format(shifted, "yyyy-MM-dd"))

    return (
        F.when(first.isNull(), fallback_col)
        .when(date_only, first)
        .when(parsed, zoned_day)
        .otherwise(fallback_col)
    )


def utc_day(instant: Column | str) -> Column:
    """The day ``YYYY-MM-DD`` of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int")).cast("string")


def date_partition_keys(day: Column | str) -> tuple[Column, Column, Column]:
    """``(year, MM, DD)`` texts of a ``YYYY-MM-DD`` day."""
    d = F.to_date(F.col(day) if isinstance(day, str) else day, "yyyy-MM-dd")
    return F.date_format(d, "yyyy"), F.date_format(d, "MM"), F.date_format(d, "dd")


def padded_page(page: Column | str) -> Column:
    """Page number zero-padded to at least three digits (7 to 007; 1234 stays)."""
    return F.format_string("%03d", F.col(page) if isinstance(page, str) else page)


def raw_page_path(day: Column | str, page: Column | str) -> Column:
    """Relative raw-layer path ``year=YYYY/month=MM/day=DD/breweries_page_NNN.json``."""
    y, m, d = date_partition_keys(day)
    return F.concat(
        F.lit("year="), y, F.lit("/month="), m, F.lit("/day="), d,
        F.lit("/breweries_page_"), padded_page(page), F.lit(".json"),
    )
