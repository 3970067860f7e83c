"""Row keys: gap-free surrogate keys, source row numbers, total counts.

A gap-free global numbering cannot use ``Window.orderBy`` without partitions
(one task holds every row) nor ``monotonically_increasing_id`` alone (gaps).
``surrogate_key`` range-partitions the rows by the full sort key, numbers rows
inside each range, freezes that layout by writing it as Parquet under the
shared checkpoint folder, and adds the cumulative row count of the preceding
ranges.  The counting pass reads only the range column; only one small row
per range (its count) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.session import new_work_dir

_PART = "__sk_part"
_POS = "__sk_pos"
_LOW_BITS = (1 << 33) - 1


def _sort_columns(order_by: Sequence[str | Column]) -> list[Column]:
    """Ascending, NULLs last, for plain names; Columns keep their own order."""
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def surrogate_key(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "id",
                  start: int = 1, num_ranges: int | None = None,
                  stats: dict | None = None, store_by: str | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order_by`` order.

    Rows that tie on the whole key get consecutive numbers in an unspecified
    order.  The work is spread over ``num_ranges`` range partitions (default:
    ``spark.sql.shuffle.partitions``); no step moves all rows through one task.
    ``stats``, if given, receives the number of rows as ``stats["rows"]``.  The
    numbered rows are stored by the column ``store_by``, if given, so that a table
    partitioned by it can be written from them without another shuffle.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_columns(order_by)
    ranged = (df.repartitionByRange(max(1, n), *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    # Freeze the range layout: the range bounds are sampled, so a second
    # evaluation could place rows differently.  The frozen rows are a Parquet
    # table in the shared checkpoint folder (columnar, so counting reads one column).
    path = new_work_dir(spark, "surrogate-key")
    if store_by:
        # A copy of the column names the folders, since an empty text would come back as NULL.
        ranged.withColumn("__folder", F.col(store_by)).write.partitionBy("__folder").parquet(path)
    else:
        ranged.write.mode("errorifexists").parquet(path)
    frozen = spark.read.schema(ranged.schema).parquet(path).select(*ranged.columns)
    counts = {r[_PART]: r["n"] for r in
              frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append((part, running))
        running += counts.get(part, 0)
    if stats is not None:
        stats["rows"] = running
    # One small row per range, joined by broadcast: a literal array would grow
    # with the number of ranges into one huge expression.
    table = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, __sk_offset bigint")
    numbered = frozen.join(F.broadcast(table), _PART).withColumn(
        id_col, (F.col("__sk_offset") + F.col(_POS) + F.lit(start)).cast("bigint"))
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def source_row_number(df: DataFrame, order_by: Sequence[str | Column],
                      col_name: str = "row_number") -> DataFrame:
    """1-based gap-free position of each row in ``order_by`` order."""
    return surrogate_key(df, order_by, id_col=col_name, start=1)


def with_total_count(df: DataFrame, col_name: str = "total_count") -> DataFrame:
    """Attach the number of rows of ``df`` to every row.

    The count is a one-row aggregate cross-joined as a broadcast, so no
    one-partition window is needed.
    """
    total = df.agg(F.count(F.lit(1)).alias(col_name))
    return df.crossJoin(F.broadcast(total))
