"""Arrays, maps and structs: unnesting, element filters and per-row statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions import arrays as N
from civicstar.operators import filters as FL
from civicstar.tables import read_table


def array_elements(df: DataFrame, column: str, pos_name: str = "position",
                   value_name: str = "element") -> DataFrame:
    """A row per element with its 1-based position; a NULL or empty array keeps one
    row with position 1 and a NULL element."""
    return (df.select("*", F.posexplode_outer(column).alias("__pos", value_name))
            .withColumn(pos_name, (F.coalesce(F.col("__pos"), F.lit(0)) + 1).cast("int"))
            .drop("__pos"))


def explode_paths(df: DataFrame, arrays: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Unnest several arrays of one row: ``(array column, position name, element name)``.

    Items on one array share its unnest; different arrays multiply, so a row
    yields the product of max(1, length) over its arrays.
    """
    out = df
    for column, pos_name, value_name in arrays:
        out = array_elements(out, column, pos_name, value_name).drop(column)
    return out


def filter_elements(df: DataFrame, column: str, condition, pos_name: str = "position",
                    value_name: str = "element") -> DataFrame:
    """Unnest and keep only the elements meeting ``condition(element)``; rows
    without a matching element vanish."""
    exploded = df.select("*", F.posexplode(column).alias("__pos", value_name))
    return (exploded.where(condition(F.col(value_name)))
            .withColumn(pos_name, (F.col("__pos") + 1).cast("int")).drop("__pos", column))


def array_explode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding unnested to (vec_id, position, element)."""
    emb = read_table(spark, tables_dir, "embeddings")
    return array_elements(emb.select("vec_id", "embedding"), "embedding") \
        .select("vec_id", "position", "element")


def array_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: length, sorted copy, distinct elements and basic statistics."""
    emb = read_table(spark, tables_dir, "embeddings")
    e = F.col("embedding")
    return emb.select(
        "vec_id", N.array_length(e).alias("length"), N.array_sorted(e).alias("sorted"),
        N.array_unique(e).alias("unique"), N.array_unique_length(e).alias("unique_length"),
        F.when(e.isNotNull(), N.array_value_count(e)).alias("value_count"),
        N.array_sum(e).alias("sum"), N.array_avg(e).alias("avg"),
        N.array_min(e).alias("min"), N.array_max(e).alias("max"))


def array_moment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: sample stdev, variance, skewness, excess kurtosis, geomean."""
    emb = read_table(spark, tables_dir, "embeddings")
    return N.with_moment_stats(emb, "embedding", ["vec_id"])


def array_distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: median, MAD, mode and entropy of the element values."""
    emb = read_table(spark, tables_dir, "embeddings")
    return N.with_distribution_stats(emb, "embedding", ["vec_id"])


def boolean_array_stats(df: DataFrame, id_col: str, flags: str | Column) -> DataFrame:
    """All, any and the true/false counts of a boolean array column per row."""
    stats = N.array_boolean_stats(flags)
    return df.select(id_col, *[v.alias(k) for k, v in stats.items()])


def map_entries(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """A row per map entry (one NULL row for a NULL or empty map), with the map's
    entry count, sorted keys and sorted values."""
    m = F.col(column)
    base = df.select(id_col, m.alias("__map"),
                     N.map_entry_count(m).alias("entry_count"),
                     N.map_keyset(m).alias("keyset"), N.map_valuelist(m).alias("valuelist"))
    exploded = base.select("*", F.explode_outer(F.map_entries("__map")).alias("__entry"))
    return exploded.select(id_col, F.col("__entry.key").alias("entry_key"),
                           F.col("__entry.value").alias("entry_value"), "entry_count",
                           "keyset", "valuelist")


def member_paths(df: DataFrame, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Struct members at any depth as plain columns: ``paths`` maps output name ->
    dotted path."""
    cols = []
    for name, path in paths.items():
        parts = path.split(".")
        c = F.col(parts[0])
        for p in parts[1:]:
            c = c.getField(p)
        cols.append(c.alias(name))
    return df.select(*keep, *cols)


def array_member_filters(df: DataFrame, column: str, keep: Sequence[str],
                         any_values: Sequence[str], all_values: Sequence[str]) -> DataFrame:
    """Rows kept by each array-member filter, tagged with the variant."""
    arr = F.col(column)
    variants = {
        "has_any": FL.filter_has_any(arr, list(any_values)),
        "not_has_any": FL.filter_not_has_any(arr, list(any_values)),
        "has_all": FL.filter_has_all(arr, list(all_values)),
        "not_has_all": FL.filter_not_has_all(arr, list(all_values)),
    }
    # One scan: each row is tagged with every variant it passes.
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in variants.items()]),
                    lambda x: x.isNotNull())
    return df.select(*keep, F.explode(tags).alias("variant")).select("variant", *keep)
