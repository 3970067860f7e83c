"""The 22 aggregators, as Spark aggregate expressions or two-pass plans.

Single-pass aggregators are ``Column`` expressions usable in any ``agg`` and
under grouping sets.  Holistic ones (median, MAD, entropy, histogram, mode)
are computed from per-(group, value) counts: a map-side combined shuffle of
distinct values, never a buffer of raw rows per group, so a group holding a
third of all rows costs only its number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def agg_count(c: str | Column | None = None) -> Column:
    """Non-NULL count of ``c``; row count when ``c`` is None or '*'."""
    if c is None or (isinstance(c, str) and c == "*"):
        return F.count(F.lit(1))
    return F.count(_c(c))


def agg_distinct_count(c: str | Column) -> Column:
    return F.count_distinct(_c(c))


def agg_sum(c: str | Column) -> Column:
    return F.sum(_c(c))


def agg_avg(c: str | Column) -> Column:
    return F.avg(_c(c).cast("double"))


def agg_min(c: str | Column) -> Column:
    return F.min(_c(c))


def agg_max(c: str | Column) -> Column:
    return F.max(_c(c))


def agg_median(c: str | Column) -> Column:
    """Exact median of numbers; the mean of the two middle values for even counts.

    One task holds the distinct values of a group.  ``operators.medians`` has medians
    of groups of any size, and of dates and text.
    """
    return F.median(_c(c).cast("double"))


def agg_mode(c: str | Column) -> Column:
    """Most frequent non-NULL value; ties go to the lowest value."""
    return F.mode(_c(c), True)


def agg_stdev(c: str | Column) -> Column:
    return F.stddev_samp(_c(c).cast("double"))


def agg_variance(c: str | Column) -> Column:
    return F.var_samp(_c(c).cast("double"))


def agg_skewness(c: str | Column) -> Column:
    """Sample skewness: population skewness * sqrt(n(n-1))/(n-2); NULL for n < 3
    or zero spread."""
    x = _c(c).cast("double")
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.var_pop(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def agg_kurtosis(c: str | Column) -> Column:
    """Sample excess kurtosis: ((n+1) g2 + 6)(n-1)/((n-2)(n-3)); NULL for n < 4
    or zero spread."""
    x = _c(c).cast("double")
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return F.when((n >= 4) & (F.var_pop(x) > 0),
                  ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def agg_geomean(c: str | Column) -> Column:
    """Geometric mean: 0 when the minimum is 0, NULL when any value is negative."""
    x = _c(c).cast("double")
    return (F.when(F.min(x) < 0, F.lit(None).cast("double"))
            .when(F.min(x) == 0, F.lit(0.0))
            .otherwise(F.exp(F.avg(F.log(x)))))


def agg_positive_geomean(c: str | Column) -> Column:
    """Geometric mean of the values above 0; NULL when there are none."""
    x = _c(c).cast("double")
    return F.exp(F.avg(F.when(x > 0, F.log(x))))


def agg_list(c: str | Column) -> Column:
    """All values, NULLs kept, in no stated order."""
    name = "v"
    return F.transform(F.collect_list(F.struct(_c(c).alias(name))), lambda s: s[name])


def agg_unique_values(c: str | Column) -> Column:
    """Distinct values ascending, with NULL once and last if present."""
    name = "v"
    return F.array_sort(F.transform(F.collect_set(F.struct(_c(c).alias(name))),
                                    lambda s: s[name]))


def agg_and(c: str | Column) -> Column:
    return F.bool_and(_c(c))


def agg_or(c: str | Column) -> Column:
    return F.bool_or(_c(c))


def agg_count_true(c: str | Column) -> Column:
    return F.count_if(_c(c))


def agg_count_false(c: str | Column) -> Column:
    return F.count_if(~_c(c))


# ------------------------------------------------------------ two-pass measures

def value_counts(df: DataFrame, keys: Sequence[str], value: str | Column,
                 value_name: str = "value") -> DataFrame:
    """Rows per (keys, non-NULL value): the input of the holistic measures."""
    v = _c(value).alias(value_name)
    return (df.select(*keys, v).where(F.col(value_name).isNotNull())
            .groupBy(*keys, value_name).agg(F.count(F.lit(1)).alias("__k")))


def entropy_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shannon entropy in bits per group from value counts: log2(n) - sum(k log2 k)/n."""
    return counts.groupBy(*keys).agg(
        (F.log2(F.sum("__k")) - F.sum(F.col("__k") * F.log2("__k")) / F.sum("__k"))
        .alias("entropy"))


def histogram_from_counts(counts: DataFrame, keys: Sequence[str],
                          value_name: str = "value") -> DataFrame:
    """Map of value -> count per group, keys ascending."""
    return counts.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.col(value_name).alias("k"), F.col("__k").cast("bigint").alias("v")))))
        .alias("histogram"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL (grouping-set keys are often NULL)."""
    if not keys:
        return left.crossJoin(F.broadcast(right))
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def mode_from_counts(counts: DataFrame, keys: Sequence[str],
                     value_name: str = "value") -> DataFrame:
    """Most frequent value per group; ties go to the lowest value."""
    order = F.struct((-F.col("__k")).alias("nk"), F.col(value_name).alias("v"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value_name), order).alias("mode"))
