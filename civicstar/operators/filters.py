"""The ten filter types as boolean Columns, with the NULL rules of a pivot filter.

Scalar filters are plain predicates (no wrapping ``coalesce``), so Catalyst
pushes them to the Parquet scan; where a predicate is NULL it keeps no row,
exactly like false.  NULL can be a listed value.  Including filters keep NULL
rows only when NULL is listed; excluding list and pattern filters keep NULL
rows unless NULL is listed; excluding range and array filters drop NULL rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split(values: Sequence[object]) -> tuple[list[object], bool]:
    plain = [v for v in values if v is not None]
    return plain, len(plain) != len(values)


def filter_in(item: str | Column, values: Sequence[object], ignore_case: bool = False) -> Column:
    """Membership; NULL rows pass only if NULL is listed."""
    col = _c(item)
    plain, has_null = _split(values)
    if ignore_case:
        cond = F.lower(col.cast("string")).isin([str(v).lower() for v in plain]) if plain \
            else F.lit(False)
    else:
        cond = col.isin(plain) if plain else F.lit(False)
    return (cond | col.isNull()) if has_null else cond


def filter_not_in(item: str | Column, values: Sequence[object],
                  ignore_case: bool = False) -> Column:
    """Exclusion; NULL rows pass unless NULL is listed."""
    col = _c(item)
    plain, has_null = _split(values)
    if ignore_case:
        member = F.lower(col.cast("string")).isin([str(v).lower() for v in plain]) if plain \
            else F.lit(False)
    else:
        member = col.isin(plain) if plain else F.lit(False)
    if has_null:
        return col.isNotNull() & ~member
    return col.isNull() | ~member


def _like_any(col: Column, patterns: Sequence[str], ignore_case: bool) -> Column:
    text = col.cast("string")
    cond = None
    for p in patterns:
        # Patterns carry no escape character, so a backslash is literal.
        p = p.replace("\\", "\\\\")
        one = F.lower(text).like(p.lower()) if ignore_case else text.like(p)
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


def filter_like(item: str | Column, patterns: Sequence[str | None],
                ignore_case: bool = False) -> Column:
    """Any pattern matches ('%' any run, '_' one character); non-text is cast."""
    col = _c(item)
    plain, has_null = _split(patterns)
    cond = _like_any(col, plain, ignore_case)
    return (cond | col.isNull()) if has_null else cond


def filter_not_like(item: str | Column, patterns: Sequence[str | None],
                    ignore_case: bool = False) -> Column:
    """No pattern matches; NULL rows pass unless NULL is listed."""
    col = _c(item)
    plain, has_null = _split(patterns)
    match = _like_any(col, plain, ignore_case)
    if has_null:
        return col.isNotNull() & ~match
    return col.isNull() | ~match


def filter_between(item: str | Column, ranges: Sequence[tuple[object, object]]) -> Column:
    """Inside any inclusive (low, high) range."""
    col = _c(item)
    cond = None
    for lo, hi in ranges:
        one = col.between(lo, hi)
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


def filter_not_between(item: str | Column, ranges: Sequence[tuple[object, object]]) -> Column:
    """Outside every inclusive range; NULL rows are dropped."""
    col = _c(item)
    cond = col.isNotNull()
    for lo, hi in ranges:
        cond = cond & ~col.between(lo, hi)
    return cond


def _array_of(col: Column, kind: str) -> Column:
    if kind == "keys":
        return F.map_keys(col)
    if kind == "values":
        return F.map_values(col)
    return col


def filter_has_any(item: str | Column, values: Sequence[object], kind: str = "array") -> Column:
    """The array (or map keys/values) holds some listed value; NULL arrays fail."""
    arr = F.array_compact(_array_of(_c(item), kind))
    return F.coalesce(F.arrays_overlap(arr, F.array(*[F.lit(v) for v in values])), F.lit(False))


def filter_has_all(item: str | Column, values: Sequence[object], kind: str = "array") -> Column:
    """The array holds every listed value; NULL arrays fail."""
    arr = _array_of(_c(item), kind)
    return F.coalesce(F.size(F.array_except(F.array(*[F.lit(v) for v in values]), arr)) == 0,
                      F.lit(False)) & arr.isNotNull()


def filter_not_has_any(item: str | Column, values: Sequence[object],
                       kind: str = "array") -> Column:
    """A non-NULL array holding none of the values."""
    arr = _array_of(_c(item), kind)
    return arr.isNotNull() & ~filter_has_any(item, values, kind)


def filter_not_has_all(item: str | Column, values: Sequence[object],
                       kind: str = "array") -> Column:
    """A non-NULL array lacking at least one of the values."""
    arr = _array_of(_c(item), kind)
    return arr.isNotNull() & ~filter_has_all(item, values, kind)


def contains_any(item: str | Column, terms: Sequence[str], ignore_case: bool = True) -> Column:
    """The text contains any term (literally); NULL never matches."""
    col = _c(item).cast("string")
    cond = None
    for t in terms:
        one = F.contains(F.lower(col), F.lit(t.lower())) if ignore_case else \
            F.contains(col, F.lit(t))
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


FILTERS = {
    "in": filter_in, "notin": filter_not_in, "like": filter_like, "notlike": filter_not_like,
    "between": filter_between, "notbetween": filter_not_between, "hasany": filter_has_any,
    "hasall": filter_has_all, "nothasany": filter_not_has_any, "nothasall": filter_not_has_all,
}


@dataclass(frozen=True)
class Filter:
    """A pivot filter: type, values, upper bounds of ranges, per-value switches."""

    column: str
    type: str
    values: tuple = ()
    to_values: tuple = ()
    enabled: tuple = ()
    case_sensitive: bool = True
    expr: Column | None = field(default=None, compare=False)

    def condition(self) -> Column | None:
        """The filter as a Column, or None when every value is disabled."""
        on = [i for i in range(len(self.values))
              if not self.enabled or i >= len(self.enabled) or self.enabled[i]]
        if not on:
            return None
        col = self.expr if self.expr is not None else F.col(self.column)
        kind = self.type.lower()
        if kind in ("between", "notbetween"):
            pairs = [(self.values[i], self.to_values[i] if i < len(self.to_values)
                      else self.values[i]) for i in on]
            return FILTERS[kind](col, pairs)
        vals = [self.values[i] for i in on]
        if kind in ("in", "notin", "like", "notlike"):
            return FILTERS[kind](col, vals, ignore_case=not self.case_sensitive)
        return FILTERS[kind](col, [v for v in vals if v is not None])


def apply_filters(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """AND of all enabled filters in one ``where``; empty filters are ignored."""
    conds = [c for c in (f.condition() for f in filters) if c is not None]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.where(cond)
