"""Cleaning and display: defaults, date and amount parsing, captions, labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The symbol shown for NULL members in display labels (U+2400).
NULL_SYMBOL = "␀"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL with a per-column default text."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(v))
                           for c, v in defaults.items()})


def parse_date(c: str | Column) -> Column:
    """``MMDDYYYY`` text to a date: exactly eight digits forming a real date, else NULL."""
    col = _c(c)
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_date(col, "MMddyyyy"))


def parse_amount(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Text amount to ``decimal(precision, scale)``.

    The value is trimmed and must be a plain decimal; it is rounded half away
    from zero.  NULL, unparseable or too-large values become 0.
    """
    col = F.trim(_c(c))
    # One digit past the scale decides the rounding; a cast of more digits would round twice.
    cut = F.regexp_replace(col, rf"(\.[0-9]{{{scale + 1}}})[0-9]+", "$1")
    wide = F.when(col.rlike(PLAIN_DECIMAL), cut.try_cast("decimal(38,10)"))
    rounded = F.round(wide, scale)
    limit = F.lit(10 ** (precision - scale))
    fitted = F.when(F.abs(rounded) < limit, rounded.cast(f"decimal({precision},{scale})"))
    return F.coalesce(fitted, F.lit(0).cast(f"decimal({precision},{scale})"))


def project_captions(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns renamed to display captions (names may hold spaces or dots)."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def display_text(c: str | Column) -> Column:
    """Label text: CR and LF become spaces, NULL becomes the visible NULL symbol."""
    return F.coalesce(F.regexp_replace(_c(c).cast("string"), r"[\r\n]", " "),
                      F.lit(NULL_SYMBOL))


def grouped_number(c: str | Column, decimals: int = 0) -> Column:
    """A number with ',' between thousands groups and fixed decimals, sign first.

    Decimals are rounded half away from zero; NULL gives the NULL symbol.
    """
    col = _c(c)
    rounded = F.round(col.cast("decimal(38,10)"), decimals) if decimals else \
        F.round(col.cast("decimal(38,10)"), 0)
    text = F.format_number(rounded, decimals)
    return F.coalesce(text, F.lit(NULL_SYMBOL))


def padded_number(c: str | Column, width: int = 2) -> Column:
    """A month, week or day number zero-padded for labels ('03')."""
    return F.lpad(_c(c).cast("string"), width, "0")


def date_text(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A date or timestamp as label text."""
    return F.date_format(_c(c), fmt)
