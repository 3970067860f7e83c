"""Per-row array and map derivations, as higher-order functions inside the JVM.

Statistics of one array run over its non-NULL elements as doubles.  Sorted
arrays let median, MAD, mode and entropy be computed in linear passes
(``aggregate`` over runs of equal values) instead of quadratic filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_length(c: str | Column) -> Column:
    """Element count, NULL elements included; NULL for a NULL array."""
    return F.array_size(_c(c))


def array_sorted(c: str | Column) -> Column:
    """Ascending, NULLs last."""
    return F.array_sort(_c(c))


def array_unique(c: str | Column) -> Column:
    """Distinct non-NULL elements ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(_c(c))))


def array_unique_length(c: str | Column) -> Column:
    return F.array_size(array_unique(c))


def _values(c: str | Column) -> Column:
    return F.transform(F.array_compact(_c(c)), lambda x: x.cast("double"))


def _n(c: str | Column) -> Column:
    return F.array_size(F.array_compact(_c(c)))


def array_value_count(c: str | Column) -> Column:
    return _n(c)


def array_sum(c: str | Column) -> Column:
    """Sum of non-NULL elements; NULL when there are none."""
    vals = _values(c)
    return F.when(F.array_size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x))


def array_avg(c: str | Column) -> Column:
    return F.try_divide(array_sum(c), _n(c))


def array_min(c: str | Column) -> Column:
    return F.array_min(_c(c))


def array_max(c: str | Column) -> Column:
    return F.array_max(_c(c))


def with_moment_stats(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Per-row stdev, variance, skewness, kurtosis and geomean of ``column``.

    The mean is computed in its own projection first, so each central moment
    is one linear pass over the array (a lambda cannot share a subexpression).
    """
    vals = _values(column)
    staged = df.select(*keep, vals.alias("__v"))
    staged = staged.select(*keep, "__v", F.array_size("__v").cast("double").alias("__n"),
                           F.aggregate("__v", F.lit(0.0), lambda a, x: a + x).alias("__sum"),
                           F.array_min("__v").alias("__lo"),
                           F.aggregate("__v", F.lit(0.0), lambda a, x: a + F.log(
                               F.when(x > 0, x))).alias("__logs"))
    staged = staged.withColumn("__mean", F.try_divide(F.col("__sum"), F.col("__n")))
    moments = F.aggregate(
        "__v", F.struct(F.lit(0.0).alias("s2"), F.lit(0.0).alias("s3"), F.lit(0.0).alias("s4")),
        lambda a, x: F.struct((a["s2"] + F.pow(x - F.col("__mean"), 2)).alias("s2"),
                              (a["s3"] + F.pow(x - F.col("__mean"), 3)).alias("s3"),
                              (a["s4"] + F.pow(x - F.col("__mean"), 4)).alias("s4")))
    staged = staged.withColumn("__m", moments)
    n = F.col("__n")
    m2, m3, m4 = (F.try_divide(F.col(f"__m.s{k}"), n) for k in (2, 3, 4))
    variance = F.when(n >= 2, F.try_divide(F.col("__m.s2"), n - 1))
    lo = F.col("__lo")
    return staged.select(
        *keep, F.sqrt(variance).alias("stdev"), variance.alias("variance"),
        F.when((n >= 3) & (m2 > 0), m3 / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2))
        .alias("skewness"),
        F.when((n >= 4) & (m2 > 0),
               ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)))
        .alias("kurtosis"),
        F.when((n == 0) | (lo < 0), F.lit(None).cast("double")).when(lo == 0, F.lit(0.0))
        .otherwise(F.exp(F.try_divide(F.col("__logs"), n))).alias("geomean"))


def _median_of_sorted(s: str) -> Column:
    """Median of a sorted, NULL-free array column ``s`` (referenced by name)."""
    col = F.col(s)
    n = F.array_size(col)
    odd = F.element_at(col, F.floor((n + 1) / 2).cast("int"))
    even = (F.element_at(col, (n / 2).cast("int")) + F.element_at(col, (n / 2 + 1).cast("int"))) / 2
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def _runs(s: Column, finish) -> Column:
    """Fold a sorted array into runs of equal values: state (prev, run, best,
    best_run, ent) where ent accumulates k*log2(k) of finished runs."""
    zero = F.struct(F.lit(None).cast("double").alias("prev"), F.lit(0).alias("run"),
                    F.lit(None).cast("double").alias("best"), F.lit(0).alias("best_run"),
                    F.lit(0.0).alias("ent"))

    def step(acc, x):
        same = acc["prev"].isNotNull() & (acc["prev"] == x)
        run = F.when(same, acc["run"] + 1).otherwise(F.lit(1))
        closed = F.when(same | (acc["run"] == 0), F.lit(0.0)) \
            .otherwise(acc["run"] * F.log2(acc["run"].cast("double")))
        better = run > acc["best_run"]
        return F.struct(x.alias("prev"), run.alias("run"),
                        F.when(better, x).otherwise(acc["best"]).alias("best"),
                        F.when(better, run).otherwise(acc["best_run"]).alias("best_run"),
                        (acc["ent"] + closed).alias("ent"))

    return F.aggregate(s, zero, step, finish)


def with_distribution_stats(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Per-row median, MAD, mode and entropy of the non-NULL elements.

    The array is sorted once; the median is its middle; |x - median| is sorted
    again for the MAD; mode and entropy come from one pass over runs of equal
    values.  All NULL without values, except entropy 0.
    """
    staged = df.select(*keep, F.array_sort(_values(column)).alias("__s"))
    staged = staged.withColumn("__median", _median_of_sorted("__s"))
    staged = staged.withColumn("__dev", F.array_sort(F.transform(
        "__s", lambda x: F.abs(x - F.col("__median")))))
    n = F.array_size("__s").cast("double")

    def finish(acc):
        last = F.when(acc["run"] > 0, acc["run"] * F.log2(acc["run"].cast("double"))) \
            .otherwise(F.lit(0.0))
        return F.struct(acc["best"].alias("mode"),
                        F.when(n > 0, F.log2(n) - F.try_divide(acc["ent"] + last, n))
                        .otherwise(F.lit(0.0)).alias("entropy"))

    staged = staged.withColumn("__r", _runs(F.col("__s"), finish))
    return staged.select(*keep, F.col("__median").alias("median"),
                         _median_of_sorted("__dev").alias("mad"),
                         F.col("__r.mode").alias("mode"),
                         F.coalesce(F.col("__r.entropy"), F.lit(0.0)).alias("entropy"))


def array_boolean_stats(flags: str | Column) -> dict[str, Column]:
    """All, any, count-true and count-false of a boolean array; NULL elements count
    as neither; a NULL array gives NULL for all four."""
    arr = _c(flags)
    known = F.filter(arr, lambda f: f.isNotNull())
    present = arr.isNotNull()
    return {
        "all_true": F.when(present, F.forall(known, lambda f: f)),
        "any_true": F.when(present, F.exists(known, lambda f: f)),
        "count_true": F.when(present, F.array_size(F.filter(known, lambda f: f))),
        "count_false": F.when(present, F.array_size(F.filter(known, lambda f: ~f))),
    }


def map_entry_count(c: str | Column) -> Column:
    """Number of entries; NULL for a NULL map."""
    col = _c(c)
    return F.when(col.isNotNull(), F.size(col))


def map_keyset(c: str | Column) -> Column:
    return F.array_sort(F.map_keys(_c(c)))


def map_valuelist(c: str | Column) -> Column:
    return F.array_sort(F.map_values(_c(c)))
