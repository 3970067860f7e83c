"""Catalog tables that are replaced whole, or one partition at a time.

A refresh never deletes files.  Each run writes a new version folder under the
table's root and then points the catalog entry at it, so a run that stops
midway leaves the previous version in place and a rerun simply writes another
version.  Old version folders are left for the operator's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from civicstar.session import join_path


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Folder beside a partition's files; readers of the table pass over names that begin with "_".
_BATCHES = "_batches"


def _partition_spec(partition: Mapping[str, str]) -> str:
    return ", ".join(f"{k} = {_quote(v)}" for k, v in partition.items())


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote(location)}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def full_refresh(df: DataFrame, table: str, root: str, *,
                 partition_by: Sequence[str] = (),
                 cluster_by: Sequence[str] = (),
                 table_comment: str | None = None,
                 column_comments: Mapping[str, str] | None = None,
                 version: str | None = None) -> str:
    """Replace the contents of catalog table ``table`` with ``df``.

    Writes Parquet to ``<root>/<version>`` (a new folder), then re-registers the
    table there with its table and column comments.  Returns the folder.

    With ``partition_by``, rows are first range-partitioned by the partition
    columns and ``cluster_by`` (a high-cardinality key), so each task holds a
    contiguous slice of one partition value: about one file per task instead of
    one per task and partition value, and no task holds a whole partition value.
    """
    spark = df.sparkSession
    version = version or f"v-{uuid.uuid4().hex[:12]}"
    location = join_path(root, version)
    comments = dict(column_comments or {})
    out = df
    if partition_by and cluster_by:
        out = out.repartitionByRange(*partition_by, *cluster_by)
    for col_name, comment in comments.items():
        out = out.withMetadata(col_name, {"comment": comment})
    writer = out.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)

    spark.sql(f"DROP TABLE IF EXISTS {table}")
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        + (f" COMMENT {_quote(comments[f.name])}" if f.name in comments else "")
        for f in out.schema.fields)
    ddl = f"CREATE TABLE {table} ({cols}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    ddl += f" LOCATION {_quote(location)}"
    if table_comment:
        ddl += f" COMMENT {_quote(table_comment)}"
    spark.sql(ddl)
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return location


def replace_partition(df: DataFrame, table: str, root: str, partition: Mapping[str, str],
                      version: str | None = None, batches: Sequence[str] = ()) -> str:
    """Swap one partition of a partitioned catalog table for the rows of ``df``.

    The new rows are written to a new folder and the partition is pointed at
    it; files of other partitions are not touched, and rerunning gives the same
    table.  ``df`` must not contain the partition columns.  ``batches`` names what
    the rows include (see ``partition_batches``); the names are in place before the
    partition is pointed at them, so rows and names always change together.
    """
    spark = df.sparkSession
    version = version or f"v-{uuid.uuid4().hex[:12]}"
    spec_path = "/".join(f"{k}={v}" for k, v in partition.items())
    location = join_path(root, "_partitions", spec_path, version)
    df.write.mode("errorifexists").parquet(location)
    if batches:
        names = spark.createDataFrame([(name,) for name in batches], "batch string")
        names.coalesce(1).write.parquet(join_path(location, _BATCHES))
    spec = _partition_spec(partition)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})")
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_quote(location)}")
    spark.sql(f"REFRESH TABLE {table}")
    return location


def partition_batches(spark: SparkSession, table: str, partition: Mapping[str, str]) -> list[str]:
    """The batches that ``replace_partition`` noted for the partition's present rows."""
    if not spark.sql(f"SHOW PARTITIONS {table} PARTITION ({_partition_spec(partition)})").count():
        return []
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({_partition_spec(partition)})")
    location = about.where("col_name = 'Location'").first()["data_type"]
    try:
        return sorted(row["batch"] for row in spark.read.schema("batch string")
                      .parquet(join_path(location, _BATCHES)).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def publish_partitions(spark: SparkSession, table: str, schema: T.StructType, root: str, column: str,
                       locations: Mapping[str, str], table_comment: str | None = None) -> DataFrame:
    """Make ``table`` consist of stored folders, each the partition of one ``column`` value.

    No row is copied.  Folders may hold more columns than ``schema``.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY ({column}) "
              f"LOCATION {_quote(join_path(root, f'v-{uuid.uuid4().hex[:12]}'))}"
              + (f" COMMENT {_quote(table_comment)}" if table_comment else ""))
    if locations:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"PARTITION ({column} = {_quote(value)}) LOCATION {_quote(folder)}"
            for value, folder in sorted(locations.items())))
    return spark.table(table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a session view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
