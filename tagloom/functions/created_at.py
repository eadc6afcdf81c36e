"""Reading the creation time a post carries, ``Www Mmm dd HH:mm:ss +0000 yyyy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day and month abbreviations as they appear in creation times.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

CREATED_AT_PATTERN = (
    r"^(?:" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") (\d{2}) "
    r"(\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})\z"
)


def created_at_timestamp(created_at: Column) -> Column:
    """The UTC creation time as ``timestamp_ntz``; null when absent or malformed."""
    ok = F.coalesce(F.regexp_like(created_at, F.lit(CREATED_AT_PATTERN)), F.lit(False))

    def part(i: int) -> Column:
        return F.regexp_extract(created_at, CREATED_AT_PATTERN, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1))
    ts = F.try_make_timestamp_ntz(
        part(6).cast("int"), month.cast("int"), part(2).cast("int"),
        part(3).cast("int"), part(4).cast("int"), part(5).cast("decimal(8,6)"),
    )
    return F.when(ok, ts)


def created_day(created_at: Column) -> Column:
    """The UTC creation date; null when absent or malformed."""
    return F.to_date(created_at_timestamp(created_at))


def created_at_hour(created_at: Column) -> Column:
    """The UTC creation time truncated to the hour; null when absent or malformed.

    Built from its fields rather than with ``date_trunc``, which would pass
    through the session time zone.
    """
    full = created_at_timestamp(created_at)
    return F.when(
        full.isNotNull(),
        F.make_timestamp_ntz(
            F.year(full), F.month(full), F.dayofmonth(full), F.hour(full), F.lit(0), F.lit(0).cast("decimal(8,6)")
        ),
    )


def utc_instant(wall_clock_utc: Column) -> Column:
    """A zone-less UTC wall-clock time as an instant (``timestamp``), computed
    from its fields so the session time zone plays no part."""
    seconds = (
        F.unix_date(F.to_date(wall_clock_utc)).cast("bigint") * 86400
        + F.hour(wall_clock_utc) * 3600
        + F.minute(wall_clock_utc) * 60
        + F.second(wall_clock_utc)
    )
    return F.timestamp_seconds(seconds)


def utc_wall_clock(instant: Column) -> Column:
    """An instant as its zone-less UTC wall-clock time (whole seconds)."""
    seconds = F.unix_seconds(instant)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    rest = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (rest / 3600).cast("int"), (F.pmod(rest, F.lit(3600)) / 60).cast("int"), F.pmod(rest, F.lit(60)).cast("decimal(8,6)"),
    )
