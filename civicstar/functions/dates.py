"""Date and time derivations usable as pivot items, filters and measure inputs.

Timestamps without a zone are read as UTC wall-clock values: epochs are
computed as a difference from the NTZ epoch, so the session time zone never
shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and day names; days start on Sunday.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
MONTH_SHORT = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov",
               "Dec"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
DAY_SHORT = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    return F.date_format(_c(c), "yyyy-MM-dd")


def local_date(c: str | Column) -> Column:
    return F.to_date(_c(c))


def year(c: str | Column) -> Column:
    return F.year(_c(c))


def iso_year(c: str | Column) -> Column:
    """Year of the ISO week the date falls in."""
    return F.extract(F.lit("YEAROFWEEK"), _c(c)).cast("int")


def quarter_label(c: str | Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_c(c)).cast("string"))


def month_num(c: str | Column) -> Column:
    return F.month(_c(c))


def month_name(c: str | Column, short: bool = False) -> Column:
    """English month name; group and sort by ``month_num``."""
    names = MONTH_SHORT if short else MONTH_NAMES
    return F.get(F.array(*[F.lit(n) for n in names]), F.month(_c(c)) - 1)


def week_num(c: str | Column) -> Column:
    """ISO week number, 1-53."""
    return F.weekofyear(_c(c))


def day_of_year(c: str | Column) -> Column:
    return F.dayofyear(_c(c))


def day_of_month(c: str | Column) -> Column:
    return F.dayofmonth(_c(c))


def day_of_week(c: str | Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(_c(c)) - 1).cast("int")


def iso_day_of_week(c: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_c(c)) + 1).cast("int")


def day_name(c: str | Column, short: bool = False) -> Column:
    """English day name, ordered from Sunday by ``day_of_week``."""
    names = DAY_SHORT if short else DAY_NAMES
    return F.get(F.array(*[F.lit(n) for n in names]), F.dayofweek(_c(c)) - 1)


def _as_ntz(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00, the value read as UTC."""
    return _timestampdiff(_as_ntz(_c(c)))


def _timestampdiff(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def epoch(c: str | Column, unit: str = "second") -> Column:
    """Seconds as a fractional double; millis, micros and nanos as integers."""
    micros = epoch_micros(c)
    unit = unit.lower()
    if unit in ("second", "seconds", "s"):
        return micros.cast("double") / F.lit(1_000_000.0)
    if unit in ("milli", "millis", "ms"):
        return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("bigint")
    if unit in ("micro", "micros", "us"):
        return micros.cast("bigint")
    if unit in ("nano", "nanos", "ns"):
        return (micros * F.lit(1000)).cast("bigint")
    raise ValueError(f"unknown epoch unit {unit!r}")


def iso_time(c: str | Column) -> Column:
    return F.date_format(_c(c), "HH:mm:ss")


def time_part(c: str | Column, part: str) -> Column:
    """Hour, minute or whole second of a timestamp."""
    col = _c(c)
    fn = {"hour": F.hour, "minute": F.minute, "second": F.second}[part]
    return fn(col).cast("int")


def from_epoch_millis(c: str | Column) -> Column:
    """A TIMESTAMP_NTZ ``c`` milliseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MILLISECOND", _c(c), F.expr(_EPOCH_NTZ))
