"""Exact middle values of groups of any size, for every type that can be sorted.

Equal values are counted first.  The counts are then sorted over all tasks by group and value, so a
group with very many values lies in several tasks, and none of them holds it whole.  The sizes of these
pieces tell which of them the middle is in, and only those are looked through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.operators.measures import null_safe_join, value_counts
from civicstar.session import new_work_dir


def middle_values(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """``values, low, high`` of each group: its non-NULL values and the two middle ones.

    For an odd count both are the middle value.  NULL keys form groups; groups without values are absent.
    """
    return middle_of_counts(value_counts(df, keys, value), keys)


def middle_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``middle_values`` from the rows of ``value_counts``."""
    return _middle(_sorted(counts, keys), keys)


def _sorted(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The counts stored in order of group and value, with the task that holds each."""
    folder = new_work_dir(counts.sparkSession, "medians")
    (counts.repartitionByRange(*keys, "value").withColumn("__task", F.spark_partition_id())
     .write.parquet(folder))
    return counts.sparkSession.read.parquet(folder)


def _middle(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    before = Window.partitionBy(*keys).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (stored.groupBy(*keys, "__task").agg(F.sum("__k").alias("__size"))
              .withColumns({"__before": F.coalesce(F.sum("__size").over(before), F.lit(0)),
                            "values": F.sum("__size").over(Window.partitionBy(*keys))})
              .withColumns({"__low": F.floor((F.col("values") + 1) / 2), "__high": F.floor(F.col("values") / 2) + 1})
              .where((F.col("__before") < F.col("__high"))
                     & (F.col("__before") + F.col("__size") >= F.col("__low"))).drop("__size"))
    up_to = F.col("__before") + F.sum("__k").over(Window.partitionBy(*keys, "__task").orderBy("value"))
    found = null_safe_join(stored, pieces, [*keys, "__task"]).withColumn("__to", up_to)

    def at(place: str) -> Column:
        return F.min(F.when(F.col("__to") >= F.col(place), F.col("value")))

    return found.groupBy(*keys, "values").agg(at("__low").alias("low"), at("__high").alias("high"))


def medians_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``median`` of each group, for an even count between the two middle values.

    Numbers give their mean as a double, dates the day halfway, and other types the lower value.
    """
    return _medians(_sorted(counts, keys), keys)


def _medians(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    kind = stored.schema["value"].dataType
    if isinstance(kind, T.NumericType):
        median = (F.col("low").cast("double") + F.col("high").cast("double")) / 2
    else:
        median = middle_date() if isinstance(kind, T.DateType) else F.col("low")
    return _middle(stored, keys).select(*keys, median.alias("median"))


def median_and_mad(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact ``median`` and unscaled median absolute deviation ``mad`` of each group's numbers.

    The deviations are counted like the values were, so equal ones stay one row.
    """
    stored = _sorted(counts, keys)
    median = _medians(stored, keys)
    off = null_safe_join(stored, median, keys).withColumn(
        "value", F.abs(F.col("value").cast("double") - F.col("median")))
    deviations = off.groupBy(*keys, "value").agg(F.sum("__k").alias("__k"))
    mad = medians_of_counts(deviations, keys).withColumnRenamed("median", "mad")
    return null_safe_join(median, mad, keys)


def middle_date(low: str = "low", high: str = "high") -> Column:
    """The day halfway between two dates; a half day is dropped."""
    return F.date_add(low, F.floor(F.date_diff(high, low) / 2).cast("int"))
