"""Bulk import: landed feed files and archives into the raw layer.

Every job takes paths as arguments.  The raw tables are written partitioned
by cycle; each load writes a new version and swaps the catalog entry, so a
stopped load leaves the previous complete version in place.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.plans.warehouse import Warehouse
from civicstar.sinks.tables import publish_partitions, replace_partition
from civicstar.sources import feeds as S
from civicstar.sources.archives import default_member, zip_member_lines
from civicstar.sources.dialects import relative_lines, scan_extracts
from civicstar.sources.files import load_seed
from civicstar.tables import FEEDS, FEEDS_BY_TABLE, LINEAGE_FIELDS, Feed, cycles

log = logging.getLogger(__name__)


def _feed(feed: Feed | str) -> Feed:
    return FEEDS_BY_TABLE[feed] if isinstance(feed, str) else feed


def _columns(spark: SparkSession, feed: Feed, header_path: str | None) -> list[str]:
    """Feed columns from its header file (width and names), else the known layout."""
    return S.read_header(spark, header_path) if header_path else list(feed.columns)


def _store(lines: DataFrame, columns: Sequence[str], feed: Feed, ingest: Column, folder: str) -> None:
    """Write all lines, parsed, by cycle and outcome, so that malformed ones are counted without another scan.

    ``lines`` may have an ``error`` column, for a file that has no lines because it can't be read.
    """
    if "error" not in lines.columns:
        lines = lines.withColumn("error", F.lit(None).cast("string"))
    outcome = F.when(F.col("error").isNotNull(), "error").otherwise(F.col("__status"))
    (S.parse_lines(lines, columns)
     .select(*columns, ingest.alias("ingest_timestamp"), F.col("file_name").alias("source_file_name"),
             F.col("line_no").cast("bigint").alias("source_file_row_number"), "error",
             S.cycle_from_name(F.col("file_name"), feed.prefix).alias("source_file_year"),
             outcome.alias("outcome"))
     .write.partitionBy("source_file_year", "outcome").parquet(folder))


def _store_apart(cycles: Sequence[str], store: Callable[[Sequence[str]], str]) -> tuple[list[str], dict[str, str]]:
    """Store cycles together, and in ever smaller groups where that fails: folders, and the errors by cycle."""
    try:
        return [store(cycles)], {}
    except Exception as error:  # Whatever one file raises, other cycles must still load.
        if len(cycles) == 1:
            return [], {cycles[0]: f"{type(error).__name__}: {str(error).strip().splitlines()[0]}"}
    half = len(cycles) // 2
    (some, bad), (others, worse) = (_store_apart(part, store) for part in (cycles[:half], cycles[half:]))
    return some + others, bad | worse


def _publish_load(spark: SparkSession, wh: Warehouse, feed: Feed, columns: Sequence[str], folders: Sequence[str],
                  failed: dict[str, str], expected: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
    """Make the stored well-formed lines the raw table, and publish what became of each file and cycle."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + LINEAGE_FIELDS)
    stored = [spark.read.schema(T.StructType(schema.fields + [
        T.StructField("error", T.StringType()), T.StructField("outcome", T.StringType())])).parquet(folder)
        .withColumn("folder", F.lit(folder)) for folder in folders]
    empty = spark.createDataFrame([], T.StructType(schema.fields).add("error", "string").add("outcome", "string")
                                  .add("folder", "string"))
    lines = reduce(DataFrame.unionByName, stored, empty)
    files = wh.publish(
        lines.groupBy("folder", "source_file_year", "source_file_name").agg(
            F.count_if(F.col("outcome") == "ok").alias("rows_loaded"),
            F.count_if(F.col("outcome").isin("quote", "width")).alias("malformed_lines"),
            F.count_if(F.col("outcome") == "empty").alias("empty_lines"), F.max("error").alias("error")),
        "raw", f"{feed.table}_load_files", comment=f"Outcome of the last {feed.table} load by file")
    good = files.where("rows_loaded > 0").select("folder", "source_file_year").distinct().collect()
    table = publish_partitions(
        spark, f"raw.{feed.table}", schema, wh.table_root("raw", feed.table), "source_file_year",
        {r["source_file_year"]: f"{r['folder']}/source_file_year={r['source_file_year']}/outcome=ok" for r in good},
        feed.title)
    errors = files.where("error is not null").select(F.col("source_file_year").alias("cycle"), "error").union(
        spark.createDataFrame(list(failed.items()), "cycle string, error string"))
    read = lines.where("outcome != 'error'").withColumnRenamed("outcome", "__status")
    status = S.cycle_status(read, feed.prefix, "source_file_name", expected, errors)
    status = wh.publish(status, "raw", f"{feed.table}_load_status",
                        comment=f"Per-cycle outcome of the last {feed.table} load")
    for r in status.where(F.col("status") != "ok").collect():
        log.warning("%s cycle %s: %s", feed.table, r["cycle"], r["error"])
    return table, status


def _load(spark: SparkSession, folder: str, feed: Feed | str, suffix: str, header_path: str | None,
          warehouse: Warehouse | None, ingest: Column | None, expected: Sequence[str] | None,
          read: Callable[[str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    feed = _feed(feed)
    wh = warehouse or Warehouse.create(spark)
    columns = _columns(spark, feed, header_path)
    ingest = S.load_time() if ingest is None else ingest

    def store(cycles: Sequence[str]) -> str:
        target = wh.new_version("raw", feed.table)
        years = ",".join(cycle[-2:] for cycle in cycles)
        _store(read(f"{feed.prefix}{{{years}}}*.{suffix}"), columns, feed, ingest, target)
        return target

    found = S.landed_cycles(spark, folder, feed.prefix, suffix)
    folders, failed = _store_apart(found, store) if found else ([], {})
    return _publish_load(spark, wh, feed, columns, folders, failed, expected)


def load_feed_files(spark: SparkSession, landing_dir: str, feed: Feed | str,
                    header_path: str | None = None, warehouse: Warehouse | None = None,
                    ingest: Column | None = None,
                    expected_cycles: Sequence[str] | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Load ``<prefix>NN_*.txt`` files of one feed into ``raw.<table>``.

    Returns the loaded table and the per-cycle status (rows loaded, malformed lines skipped, error);
    ``raw.<table>_load_files`` has the same by file.  Malformed lines never stop the load.  All cycles load
    in one pass; if that fails, smaller groups do, so that an unreadable file costs only its own cycle.  A
    cycle with no file is reported too.
    """
    return _load(spark, landing_dir, feed, "txt", header_path, warehouse, ingest, expected_cycles,
                 lambda glob: S.numbered_lines(spark, landing_dir, path_glob=glob))


def load_zip_archives(spark: SparkSession, archive_dir: str, feed: Feed | str,
                      header_path: str | None = None, warehouse: Warehouse | None = None,
                      ingest: Column | None = None, member_for=default_member,
                      expected_cycles: Sequence[str] | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Load the named member of every ``<prefix>NN_*.zip`` archive into ``raw.<table>``.

    An archive that lacks its member, or is damaged anywhere, loads no rows and marks its cycle as an
    error; the other archives still load.
    """
    return _load(spark, archive_dir, feed, "zip", header_path, warehouse, ingest, expected_cycles,
                 lambda glob: zip_member_lines(spark, archive_dir, member_for, path_glob=glob))


def reject_report(spark: SparkSession, landing_dir: str, feed: Feed | str,
                  header_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rejected lines of a feed's landed files with their reasons, and the count
    of rejected lines per file and reason."""
    feed = _feed(feed)
    columns = _columns(spark, feed, header_path)
    lines = S.numbered_lines(spark, landing_dir, path_glob=f"{feed.prefix}[0-9][0-9]*.txt")
    rejects = S.reject_lines(S.parse_lines(lines, columns))
    counts = rejects.groupBy("source_file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"))
    return rejects, counts


def reload_cycle(spark: SparkSession, table: str, table_root: str, cycle: str,
                 new_rows: DataFrame) -> DataFrame:
    """Replace one cycle of a raw table partitioned by ``source_file_year``.

    The new rows go to a new folder and the partition is re-pointed, so other
    cycles' files are never rewritten and a rerun (also after a stop) gives
    the same table.
    """
    rows = new_rows.where(F.col("source_file_year") == cycle).drop("source_file_year")
    replace_partition(rows, table, table_root, {"source_file_year": cycle})
    return spark.table(table)


def import_all_feeds(spark: SparkSession, landing_dir: str,
                     header_dir: str | None = None, warehouse: Warehouse | None = None,
                     feeds: Sequence[Feed] = FEEDS, first: int = 2000, last: int = 2026
                     ) -> DataFrame:
    """Load every feed for every cycle; one status row per feed and cycle.

    Cycles without files are reported 'missing', and cycles with unreadable files
    as errors; neither stops the others.
    """
    wh = warehouse or Warehouse.create(spark)
    expected = cycles(first, last)
    outcomes = []
    for feed in feeds:
        header = f"{header_dir.rstrip('/')}/{feed.prefix}_header_file.csv" if header_dir else None
        _, status = load_feed_files(spark, landing_dir, feed, header, wh,
                                    expected_cycles=expected)
        outcomes.append(status.select(F.lit(feed.table).alias("feed"), "cycle",
                                      "rows_loaded", "status"))
    out = outcomes[0]
    for o in outcomes[1:]:
        out = out.unionByName(o)
    return out


EXTRACT_COLUMNS = ("committee_id", "state", "amount_usd", "receipt_date", "note")


def load_extracts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Receipts from extracts under ``root/folder``: decimal commas and day-first dates become typed values.

    An amount or date in any other form is NULL; its row stays.
    """
    rows = scan_extracts(relative_lines(spark, root, [folder]), EXTRACT_COLUMNS)
    amount, day = F.col("amount_usd"), F.col("receipt_date")
    return rows.withColumns({
        "amount_usd": F.when(amount.rlike(r"^-?[0-9]+(,[0-9]{1,2})?$"),
                             F.replace(amount, F.lit(","), F.lit(".")).try_cast("decimal(12,2)")),
        "receipt_date": F.when(day.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(day, "dd.MM.yyyy"))})


def load_code_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Code lists from headed files ``<list>.csv``, in the form of the ``code_list`` table.

    Every column is text with its spaces, and empty fields are NULL.
    """
    rows = load_seed(spark, folder, with_file="list_name")
    text = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("code", "name", "explanation")]
    return rows.select(F.regexp_replace("list_name", r"\.csv$", "").alias("list_name"), *text)


def check_code_lists(code_list: DataFrame) -> DataFrame:
    """Failures of the tests declared for code lists: codes and names are present, and none occurs twice."""
    columns = ("code", "name")
    values = code_list.select("list_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = values.groupBy("list_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    tests = F.array(
        F.struct(F.lit("not_null").alias("test"), F.when(F.col("value").isNull(), F.col("n")).otherwise(0).alias("bad")),
        F.struct(F.lit("unique").alias("test"),
                 F.when(F.col("value").isNotNull() & (F.col("n") > 1), 1).otherwise(0).cast("long").alias("bad")))
    return (counts.select("list_name", "column_name", F.inline(tests)).groupBy("list_name", "column_name", "test")
            .agg(F.sum("bad").alias("failures")))
