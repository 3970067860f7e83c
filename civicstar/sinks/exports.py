"""File exports written by the executors: Parquet, delimited text and JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def export_parquet(df: DataFrame, path: str, *, codec: str = "snappy",
                   compression_level: int | None = None,
                   row_group_bytes: int | None = None,
                   partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is observed while the files are written, so the data is read
    once.  ``row_group_bytes`` sets ``parquet.block.size`` (bytes, not rows).
    """
    obs = Observation("export_parquet")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists").option("compression", codec)
    if compression_level is not None and codec == "zstd":
        writer = writer.option("parquet.compression.codec.zstd.level", str(compression_level))
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def delimited_options(delimiter: str = "\t", header: bool = True, null_value: str = "",
                      quote: str = '"', escape: str = '"',
                      date_format: str = "yyyy-MM-dd",
                      timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                      compression: str | None = None) -> dict[str, str]:
    """Writer options for delimited text: values are written untrimmed, a value
    holding the delimiter, the quote or a line break is quoted with inner quotes
    doubled, and NULL and '' are both written as ``null_value``."""
    opts = {
        "sep": delimiter, "header": str(header).lower(), "nullValue": null_value,
        "emptyValue": null_value, "quote": quote, "escape": escape,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "dateFormat": date_format, "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
    }
    if compression:
        opts["compression"] = compression
    return opts


def export_delimited(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as delimited text (default: tab-separated with a header)."""
    df.write.mode("errorifexists").options(**delimited_options(**options)).csv(path)


def export_json(df: DataFrame, path: str, *, compression: str | None = None,
                timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write JSON lines; NULL fields are written as ``null``, not dropped."""
    writer = (df.write.mode("errorifexists").option("ignoreNullFields", "false")
              .option("timestampFormat", timestamp_format)
              .option("timestampNTZFormat", timestamp_format))
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def export_json_arrays(df: DataFrame, path: str) -> None:
    """Write each output file as one JSON array of objects.

    Every partition becomes one file: its first line opens the array, the others
    start with a comma, and its last line closes it.  The objects are frozen
    with a checkpoint first so the per-partition counts match the written rows.
    """
    objects = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                  {"ignoreNullFields": "false"}).alias("obj"))
    framed = (objects.withColumn("part", F.spark_partition_id())
              .withColumn("pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint(eager=True))
    last = framed.groupBy("part").agg((F.count(F.lit(1)) - 1).alias("last"))
    line = F.concat(F.when(F.col("pos") == 0, F.lit("[")).otherwise(F.lit(",")),
                    F.col("obj"),
                    F.when(F.col("pos") == F.col("last"), F.lit("]")).otherwise(F.lit("")))
    # One row per partition, broadcast back to its rows; the join keeps each
    # row in its partition, so each file is still one array.
    framed.join(F.broadcast(last), "part").select(line.alias("value")) \
        .write.mode("errorifexists").text(path)


def convert_format(df: DataFrame, path: str, fmt: str,
                   options: Mapping[str, str] | None = None) -> None:
    """Copy a whole source to another file format: parquet, csv, json or text."""
    if fmt == "parquet":
        export_parquet(df, path, **dict(options or {}))
    elif fmt == "csv":
        export_delimited(df, path, **dict(options or {"delimiter": ","}))
    elif fmt == "json":
        export_json(df, path, **dict(options or {}))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
