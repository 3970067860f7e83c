"""Column profiles, samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _as_text(c: str, dtype: T.DataType):
    """Value as text: strings unchanged, timestamps without trailing zeros."""
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def column_statistics(df: DataFrame) -> DataFrame:
    """Per column, in table order: min and max as text, non-NULL and exact distinct counts.

    Min, max and counts come from one aggregate.  Exact distinct counts come
    from (column, value) pairs combined map-side, avoiding one distinct
    aggregate per column (which would copy every row once per column).
    """
    fields = df.schema.fields
    stats = df.agg(*[F.struct(F.min(f"`{f.name}`").alias("lo"), F.max(f"`{f.name}`").alias("hi"),
                              F.count(f"`{f.name}`").alias("n")).alias(f"s{i}")
                     for i, f in enumerate(fields)])
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"s{i}.lo").cast("string").alias("min_value"),
                 F.col(f"s{i}.hi").cast("string").alias("max_value"),
                 F.col(f"s{i}.n").alias("value_count"))
        for i, f in enumerate(fields)])).alias("r")).select("r.*")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), _as_text(f.name, f.dataType).alias("v"))
        for i, f in enumerate(fields)])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    distinct = (pairs.distinct().groupBy("position")
                .agg(F.count(F.lit(1)).alias("distinct_count")))
    out = rows.join(distinct, "position", "left")
    return out.select("column_name", F.col("position").cast("int"), "min_value", "max_value",
                      F.col("value_count").cast("bigint"),
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")
                      ).orderBy("position")


def summarize(df: DataFrame, numeric_columns: tuple[str, ...] = (),
              lg_config_k: int = 14, accuracy: int = 10_000) -> DataFrame:
    """A summary row per column from one aggregate: type, min, max, approximate
    distinct count, row count and NULL share; mean, sample deviation and
    approximate quartiles for ``numeric_columns``.

    Distinct counts use mergeable HLL sketches (2^``lg_config_k`` buckets,
    about 0.8% relative error at 14), one compact binary buffer per column.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        parts = [F.min(c).cast("string").alias("lo"), F.max(c).cast("string").alias("hi"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), lg_config_k))
                 .alias("approx"),
                 F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled")]
        if f.name in numeric_columns:
            x = c.cast("double")
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
            parts += [F.avg(x).alias("avg"), F.stddev_samp(x).alias("std"),
                      q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75")]
        else:
            none = F.lit(None).cast("double")
            parts += [none.alias("avg"), none.alias("std"), none.alias("q25"),
                      none.alias("q50"), none.alias("q75")]
        aggs.append(F.struct(*parts).alias(f"s{i}"))
    stats = df.agg(*aggs)
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("column_type"),
                 F.col(f"s{i}.lo").alias("min"), F.col(f"s{i}.hi").alias("max"),
                 F.col(f"s{i}.approx").alias("approx_unique"), F.col(f"s{i}.avg").alias("avg"),
                 F.col(f"s{i}.std").alias("std"), F.col(f"s{i}.q25").alias("q25"),
                 F.col(f"s{i}.q50").alias("q50"), F.col(f"s{i}.q75").alias("q75"),
                 F.col(f"s{i}.rows").alias("count"),
                 F.try_divide(F.lit(100.0) * (F.col(f"s{i}.rows") - F.col(f"s{i}.filled")),
                              F.col(f"s{i}.rows")).alias("null_percentage"))
        for i, f in enumerate(fields)])).alias("r")).select("r.*")
    return rows.withColumn("approx_unique", F.col("approx_unique").cast("bigint")) \
        .withColumn("count", F.col("count").cast("bigint"))


def sample_rows(df: DataFrame, size: int = 100, unit: str = "rows", seed: int = 42,
                row_key: Sequence[Column] = ()) -> DataFrame:
    """A reproducible random sample: exactly ``size`` rows (or all), or each row
    kept with probability ``size`` percent.

    Rows are drawn by a hash of the seed and ``row_key``, which must differ for every
    row (such as file and row index); then no row is shuffled.  Without it, rows are
    drawn by their values and, among equal rows, a copy number.  Either way the sample
    doesn't depend on how the input is split."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    drawn = df.withColumn("__draw", F.xxhash64(F.lit(seed), *row_key)) if row_key else (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
             .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
             .withColumn("__draw", F.xxhash64(F.lit(seed), "__copy", *columns)))
    if unit == "rows":
        return drawn.orderBy("__draw", *([] if row_key else columns)).limit(size).select(*columns)
    if unit == "percent":
        return drawn.where(F.pmod("__draw", F.lit(10**9)) < size * 10**7).select(*columns)
    raise ValueError(f"unknown sample unit {unit!r}")


def preview(df: DataFrame, n: int = 100, col_name: str = "row_number") -> DataFrame:
    """The first ``n`` rows in scan order, numbered 1..n.  Only the ``n`` rows
    reach the numbering window."""
    limited = df.limit(n).withColumn("__scan", F.monotonically_increasing_id())
    w = Window.orderBy("__scan")
    return limited.select(F.row_number().over(w).cast("bigint").alias(col_name),
                          *[F.col(f"`{c}`") for c in df.columns])
