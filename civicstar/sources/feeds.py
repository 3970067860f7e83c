"""Headerless pipe-delimited feed files: line numbering, parsing and loading.

Parsing is a set of JVM-side column expressions, shared by the batch loader,
the ZIP loader and the streaming loader:

* a line is well formed when every field is either unquoted (not starting
  with '"') or fully quoted with inner quotes doubled;
* a well-formed line must have exactly the header's number of fields;
* fields are trimmed, unquoted, and '' or 'NULL' become NULL;
* empty lines are ignored.

Line numbers of plain text files are exact without a one-task pass: rows are
numbered inside each file split (in scan order), and each split is offset by
the line count of the earlier splits of its file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicstar.operators.clean import PLAIN_DECIMAL
from civicstar.operators.lookups import bounded_broadcast
from civicstar.tables import cycles

# One field: quoted with doubled inner quotes, or unquoted not starting with a quote.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^|"][^|]*|)'
WELL_FORMED = rf"^{_FIELD}(?:\|{_FIELD})*$"
# Fields of a well-formed line, in order (group 1 of each match), matched on the
# line with a '|' put in front, so that every match consumes its delimiter and
# an empty first field is not skipped as a zero-length match.
_FIELDS = r'\|("(?:[^"]++|"")*+"|[^|]*)'
# Largest per-split table broadcast to the lines when numbering them.
MAX_SPLITS_BROADCAST = 1_000_000


def numbered_lines(spark: SparkSession, paths: str | Sequence[str],
                   path_glob: str | None = None) -> DataFrame:
    """Lines of text files with their 1-based line number in the file.

    Returns ``file_path, file_name, line_no, line``.  Each split's rows keep
    scan order, so a row's line is its position in the split plus the lines of
    the file's earlier splits (a small table with one row per split).
    """
    reader = spark.read.format("text")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = reader.load(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"))
    splits = raw.groupBy("file_path", "__block").agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file_path").orderBy("__block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    splits = bounded_broadcast(splits.select("file_path", "__block", "__first", "__offset"),
                               max_rows=MAX_SPLITS_BROADCAST)
    out = raw.join(splits, ["file_path", "__block"])
    return out.select("file_path", "file_name",
                      (F.col("__offset") + F.col("__mid") - F.col("__first") + 1)
                      .cast("bigint").alias("line_no"), "line")


def read_header(spark: SparkSession, header_path: str) -> list[str]:
    """Column names from a one-line comma-separated header file, lower-cased."""
    first = spark.read.text(header_path).first()
    if first is None:
        raise ValueError(f"empty header file {header_path}")
    return [name.strip().lower() for name in first[0].split(",")]


def _clean(field: Column) -> Column:
    t = F.trim(field)
    unquoted = F.when(t.startswith('"') & t.endswith('"') & (F.length(t) >= 2),
                      F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
                      ).otherwise(t)
    return F.when((unquoted == "") | (unquoted == "NULL"), F.lit(None).cast("string")) \
        .otherwise(unquoted)


def parse_lines(lines: DataFrame, columns: Sequence[str], line_col: str = "line") -> DataFrame:
    """Add ``__status`` ('ok', 'empty', 'quote', 'width'), ``__fields`` (the field
    count) and one text column per name in ``columns`` (NULL unless 'ok')."""
    line = F.col(line_col)
    quoted_ok = line.rlike(WELL_FORMED)
    fields = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_FIELDS), 1)
    naive = F.size(F.split(line, r"\|", -1))
    count = F.when(quoted_ok, F.size(fields)).otherwise(naive)
    status = (F.when(line == "", F.lit("empty"))
              .when(~quoted_ok, F.lit("quote"))
              .when(count != len(columns), F.lit("width"))
              .otherwise(F.lit("ok")))
    staged = lines.withColumns({"__status": status, "__fields": count, "__tokens": fields,
                                "__width": F.lit(len(columns))})
    # Clean the token array once, then pick columns by position: one small
    # expression per column keeps the generated code compact.
    staged = staged.withColumn("__tokens", F.when(F.col("__status") == "ok",
                                                  F.transform("__tokens", _clean)))
    values = {c: F.element_at(F.col("__tokens"), i + 1) for i, c in enumerate(columns)}
    return staged.withColumns(values).drop("__tokens")


def cycle_from_name(file_name: Column, prefix: str) -> Column:
    """'20' + the two digits after the feed prefix in a file name (``indiv22_...``)."""
    return F.concat(F.lit("20"), F.regexp_extract(file_name, rf"^{prefix}(\d\d)", 1))


def landed_cycles(spark: SparkSession, folder: str, prefix: str, suffix: str) -> list[str]:
    """Cycles that have a file ``<prefix>NN*.<suffix>`` in ``folder``; the files themselves aren't read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}[0-9][0-9]*.{suffix}")
             .load(folder).select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name")))
    return sorted(r["cycle"] for r in files.select(cycle_from_name(F.col("name"), prefix).alias("cycle"))
                  .distinct().collect())


def load_time() -> Column:
    """One load time for the whole run, as a TIMESTAMP_NTZ literal."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return F.lit(now).cast("timestamp_ntz")


def feed_rows(parsed: DataFrame, columns: Sequence[str], prefix: str,
              ingest: Column | None = None, name_col: str = "file_name",
              line_no_col: str = "line_no") -> DataFrame:
    """Well-formed parsed lines as raw feed rows with the four lineage columns."""
    ingest = ingest if ingest is not None else load_time()
    return parsed.where(F.col("__status") == "ok").select(
        *columns, ingest.alias("ingest_timestamp"),
        F.col(name_col).alias("source_file_name"),
        F.col(line_no_col).cast("bigint").alias("source_file_row_number"),
        cycle_from_name(F.col(name_col), prefix).alias("source_file_year"))


def cycle_status(parsed: DataFrame, prefix: str, name_col: str = "file_name",
                 expected: Sequence[str] | None = None, errors: DataFrame | None = None
                 ) -> DataFrame:
    """Per cycle: files, rows loaded, malformed and empty lines, and 'ok' or an error.

    Cycles in ``expected`` without any file are reported 'missing'.  ``errors``
    (cycle, error) adds per-cycle failures found while reading.
    """
    spark = parsed.sparkSession
    stats = parsed.groupBy(cycle_from_name(F.col(name_col), prefix).alias("cycle")).agg(
        F.count_distinct(name_col).alias("files"),
        F.count_if(F.col("__status") == "ok").alias("rows_loaded"),
        F.count_if(F.col("__status").isin("quote", "width")).alias("lines_skipped"),
        F.count_if(F.col("__status") == "empty").alias("empty_lines"))
    expected = list(expected) if expected is not None else cycles()
    wanted = spark.createDataFrame([(c,) for c in expected], "cycle string")
    out = wanted.join(stats, "cycle", "full")
    if errors is not None:
        out = out.join(errors.groupBy("cycle").agg(
            F.concat_ws("; ", F.array_sort(F.collect_set("error"))).alias("__error")),
            "cycle", "full")
    else:
        out = out.withColumn("__error", F.lit(None).cast("string"))
    return out.select(
        "cycle", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("lines_skipped", F.lit(0)).cast("bigint").alias("lines_skipped"),
        F.coalesce("empty_lines", F.lit(0)).cast("bigint").alias("empty_lines"),
        F.when(F.col("__error").isNotNull(), F.lit("error"))
        .when(F.col("files").isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"),
        F.when(F.col("__error").isNotNull(), F.col("__error"))
        .when(F.col("files").isNull(), F.lit("no file for this cycle")).alias("error"))


def reject_lines(parsed: DataFrame, date_col: str = "transaction_dt",
                 amount_col: str = "transaction_amt", name_col: str = "file_name",
                 line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Every rejected non-empty line with its reasons: 'quote', 'width', and for
    well-formed lines 'date' (not a valid MMDDYYYY date) and 'amount' (not a
    plain decimal fitting decimal(10,2))."""
    status = F.col("__status")
    dt, amt = F.col(date_col), F.trim(F.col(amount_col))
    bad_date = dt.isNotNull() & ~(dt.rlike("^[0-9]{8}$") &
                                  F.try_to_date(dt, "MMddyyyy").isNotNull())
    rounded = F.round(amt.try_cast("decimal(38,10)"), 2)
    bad_amount = amt.isNotNull() & ~(amt.rlike(PLAIN_DECIMAL) & (F.abs(rounded) < 100000000))
    reasons = F.array(
        F.when(status == "quote", F.lit("quote")),
        F.when((status == "width") | ((status == "quote") & (F.col("__fields") != F.col("__width"))),
               F.lit("width")),
        F.when((status == "ok") & bad_date, F.lit("date")),
        F.when((status == "ok") & bad_amount, F.lit("amount")))
    return (parsed.where(status != "empty")
            .select(F.col(name_col).alias("source_file_name"),
                    F.col(line_no_col).cast("bigint").alias("source_file_row_number"),
                    F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
                    F.col(line_col).alias("line")))


def scan_feed(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
              prefix: str, path_glob: str | None = None,
              ingest: Column | None = None) -> DataFrame:
    """Headerless pipe-delimited feed files as raw rows with lineage; malformed
    and empty lines are skipped (see ``parse_lines`` for the rules)."""
    lines = numbered_lines(spark, paths, path_glob=path_glob)
    return feed_rows(parse_lines(lines, columns), columns, prefix, ingest)
