"""Pivot datasources: Parquet, CSV, JSON, catalog tables, SQL text and file sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parquet from files, folders or file-system URIs."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.parquet(*paths)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view."""
    return spark.table(name)


def scan_sql(spark: SparkSession, text: str) -> DataFrame:
    """Any query as a datasource."""
    return spark.sql(text)


def scan_csv(spark: SparkSession, paths: str | Sequence[str], *, delimiter: str = ",",
             header: bool = True, quote: str = '"', escape: str = '"',
             null_value: str | None = None, schema: T.StructType | str | None = None,
             infer: bool = False, multiline: bool = False, with_file: str | None = None,
             options: Mapping[str, str] | None = None) -> DataFrame:
    """Delimited text.  Without a schema every column is text (no inference pass)
    unless ``infer``; ``with_file`` adds the source file name."""
    reader = (spark.read.option("sep", delimiter).option("header", str(header).lower())
              .option("quote", quote).option("escape", escape)
              .option("multiLine", str(multiline).lower())
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.csv(paths)
    if with_file:
        df = df.withColumn(with_file, F.col("_metadata.file_name"))
    return df


def scan_json(spark: SparkSession, paths: str | Sequence[str], *,
              schema: T.StructType | str | None = None, array: bool = False,
              with_file: str | None = None) -> DataFrame:
    """Line-delimited JSON (or one array per file with ``array``); fields are merged
    by name and absent keys read as NULL."""
    reader = spark.read.option("multiLine", str(array).lower())
    if schema is not None:
        reader = reader.schema(schema)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.json(paths)
    if with_file:
        df = df.withColumn(with_file, F.col("_metadata.file_name"))
    return df


def union_sources(sources: Mapping[str, DataFrame], tag: str | None = None) -> DataFrame:
    """Stack like-shaped sources by column name, keeping duplicates; columns
    missing from a source are NULL.  ``tag`` names a column holding each source's key."""
    out = None
    for key, df in sources.items():
        part = df.select(F.lit(key).alias(tag), "*") if tag else df
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources to union")
    return out


def load_seed(spark: SparkSession, paths: str | Sequence[str], with_file: str | None = None) -> DataFrame:
    """A headed code-list CSV (``code, name[, explanation]``) with every column as
    text.  Quoted commas are kept, and a byte-order mark before the first header
    is dropped from its name."""
    df = scan_csv(spark, paths, delimiter=",", header=True, multiline=True, with_file=with_file)
    return df.toDF(*[c.lstrip("\ufeff").strip() for c in df.columns])
