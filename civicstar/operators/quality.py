"""Data-quality checks.  A check returns its violations; no rows means it passed.

``failures`` turns a list of checks into one report row per check, counting
the violations of all checks in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Composite keys occurring more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL foreign keys of ``child`` with no row in ``parent``."""
    keys = parent.select(F.col(key).alias("__parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def _count_compare(df: DataFrame, compare_to: DataFrame, offset: int) -> DataFrame:
    model = df.agg(F.count(F.lit(1)).alias("model_rows"))
    other = compare_to.agg(F.count(F.lit(1)).alias("compare_rows"))
    return (model.crossJoin(other)
            .where(F.col("model_rows") != F.col("compare_rows") + F.lit(offset)))


def check_rowcount(df: DataFrame, compare_to: DataFrame) -> DataFrame:
    """One row ``(model_rows, compare_rows)`` if the row counts differ."""
    return _count_compare(df, compare_to, 0)


def check_rowcount_with_default(df: DataFrame, compare_to: DataFrame) -> DataFrame:
    """As ``check_rowcount``, expecting exactly one extra (default) row."""
    return _count_compare(df, compare_to, 1)


@dataclass(frozen=True)
class Check:
    """A declared test: the model it guards, its kind, its columns, its violations."""

    model: str
    test: str
    columns: str
    violations: DataFrame


REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("columns", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def failures(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One row per check with its number of violating rows or keys.

    Each check becomes a one-row count; the counts are stacked with
    ``unionByName`` so the whole suite runs as one job.
    """
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    parts = [c.violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
             .select(F.lit(c.model).alias("model"), F.lit(c.test).alias("test"),
                     F.lit(c.columns).alias("columns"), "failures")
             for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ batched suites
#
# A model with many foreign keys is scanned once per kind of test, not once per
# column: one aggregate counts the NULLs of every column, one exploded pass
# checks every foreign key against every parent.

def not_null_report(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """``not_null`` failures of each column, from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit("not_null").alias("test"),
                 F.lit(c).alias("columns"), F.col(c).alias("failures")) for c in columns]))
        .alias("r")).select("r.*")


def unique_report(df: DataFrame, model: str, column: str, group: str | None = None) -> DataFrame:
    """``unique`` failures: non-NULL values occurring more than once, per ``group``
    value (the group value is appended to the model name) or for the whole frame."""
    keys = [group, column] if group else [column]
    dup = (df.where(F.col(column).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1))
    if group:
        per = dup.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        groups = df.select(group).distinct()
        out = groups.join(per, group, "left")
        return out.select(F.concat(F.lit(model), F.col(group)).alias("model"),
                          F.lit("unique").alias("test"), F.lit(column).alias("columns"),
                          F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit("unique").alias("test"), F.lit(column).alias("columns"),
        "failures")


def relationships_report(df: DataFrame, model: str, parents_of: dict[str, str],
                         parents: DataFrame) -> DataFrame:
    """``relationships`` failures of several foreign keys in one pass.

    ``parents_of`` maps each key column to a parent name; ``parents`` holds
    ``(parent, key)`` rows.  Rows are first counted per combination of keys, so that
    only combinations are copied for each key; then keys are counted and anti-joined
    to the parents.  Failures count child rows.
    """
    cols = list(parents_of)
    combined = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    pairs = combined.select("n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("columns"), F.lit(parents_of[c]).alias("parent"),
                 F.col(c).cast("bigint").alias("key")) for c in cols])).alias("p")).select("n", "p.*")
    counted = (pairs.where(F.col("key").isNotNull()).groupBy("columns", "parent", "key")
               .agg(F.sum("n").alias("n")))
    orphans = counted.join(parents.select("parent", F.col("key").cast("bigint").alias("key")),
                           ["parent", "key"], "left_anti")
    per = orphans.groupBy("columns").agg(F.sum("n").cast("bigint").alias("failures"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "columns string")
    return names.join(per, "columns", "left").select(
        F.lit(model).alias("model"), F.lit("relationships").alias("test"), "columns",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def report_row(model: str, test: str, columns: str, failures: DataFrame) -> DataFrame:
    """A one-row report from a violations frame (its row count)."""
    return failures.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(columns).alias("columns"),
        "failures")
