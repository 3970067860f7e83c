"""Stored pivot reports: compatibility with sources, and running them.

A stored report is a JSON definition (rows, columns, cells, filters, totals
position) naming a datasource.  The definitions are small metadata; their
execution is ordinary distributed pivot work.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.functions import dates as D
from civicstar.functions import hashes as H
from civicstar.functions import text as X
from civicstar.operators import pivot as V
from civicstar.operators.clean import parse_amount, parse_date
from civicstar.operators.filters import Filter
from civicstar.operators.lookups import bounded_broadcast
from civicstar.session import join_path, new_work_dir
from civicstar.tables import FEEDS, read_table

log = logging.getLogger(__name__)

SPEC_SCHEMA = (
    "struct<datasource:string,"
    "rows:array<struct<column:string,derivation:string,totals:boolean>>,"
    "columns:array<struct<column:string,derivation:string,totals:boolean>>,"
    "cells:array<struct<column:string,aggregator:string,cast:string>>,"
    "filters:array<struct<column:string,type:string,values:array<string>,"
    "toValues:array<string>,caseSensitive:boolean>>,totalsPosition:string>")

# Derivations a report item may apply, by name.
DERIVATIONS = {
    "first_letter": X.first_letter, "text_length": X.text_length, "lowercase": X.lowercase,
    "uppercase": X.uppercase, "no_case": X.no_case, "no_accent": X.no_accent,
    "iso_date": D.iso_date, "year": D.year, "iso_year": D.iso_year,
    "quarter": D.quarter_label, "month_num": D.month_num, "month_name": D.month_name,
    "week_num": D.week_num, "day_of_year": D.day_of_year, "day_of_month": D.day_of_month,
    "day_of_week": D.day_of_week, "iso_day_of_week": D.iso_day_of_week,
    "day_name": D.day_name, "iso_time": D.iso_time, "local_date": D.local_date,
    "month_short": lambda c: D.month_name(c, short=True), "day_short": lambda c: D.day_name(c, short=True),
    "epoch": D.epoch, "epoch_millis": lambda c: D.epoch(c, "ms"),
    **{part: partial(D.time_part, part=part) for part in ("hour", "minute", "second")},
    "md5": H.md5_hex, "sha1": H.sha1, "sha256": H.sha256,
}


def parsed_reports(saved: DataFrame) -> DataFrame:
    """Reports with valid JSON, their definition parsed as ``spec``."""
    return (saved.where(F.try_parse_json("spec").isNotNull())
            .select("report_id", "report_name", F.from_json("spec", SPEC_SCHEMA).alias("s")))


def needed_columns(spec: Column) -> Column:
    """Distinct column names a definition needs, from rows, columns, cells, filters."""
    parts = [F.coalesce(F.transform(spec[k], lambda x: x["column"]), F.array().cast(
        "array<string>")) for k in ("rows", "columns", "cells", "filters")]
    return F.array_compact(F.array_distinct(F.concat(*parts)))


def source_columns(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per candidate source with its column names (schema metadata only)."""
    rows = [(name, [f.name for f in df.schema.fields]) for name, df in sources.items()]
    return spark.createDataFrame(rows, "table_name string, table_columns array<string>")


def find_compatible_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid report and raw feed table: compatible, and the missing names."""
    saved = read_table(spark, tables_dir, "saved_report")
    reports = parsed_reports(saved).select("report_id", needed_columns(F.col("s")).alias("need"))
    sources = source_columns(spark, {f.table: read_table(spark, tables_dir, f.table)
                                     for f in FEEDS})
    # Every report is checked against every candidate source: the source list
    # is the handful of raw tables, broadcast after a size check.
    pairs = reports.crossJoin(bounded_broadcast(sources, max_rows=10_000))
    missing = F.array_sort(F.array_except("need", "table_columns"))
    return pairs.select("report_id", "table_name", (F.size(missing) == 0).alias("compatible"),
                        missing.alias("missing"))


def _item(spec: dict, schema: T.StructType) -> V.Item:
    column = spec["column"]
    col = F.col(f"`{column}`")
    derivation = spec.get("derivation")
    name = f"{column}__{derivation}" if derivation else column
    if derivation:
        if derivation not in DERIVATIONS:
            raise ValueError(f"unknown derivation {derivation}")
        col = DERIVATIONS[derivation](col)
    return V.Item(name, col, bool(spec.get("totals")))


def _cell(spec: dict, k: int) -> V.Cell:
    agg = spec.get("aggregator") or "count"
    if agg not in V.AGGREGATORS:
        raise ValueError(f"unknown aggregator {agg}")
    col = F.col(f"`{spec['column']}`")
    if spec.get("cast"):
        col = col.try_cast(spec["cast"])
    return V.Cell(f"{agg}_{spec['column']}_{k}", col, agg)


def _filter(spec: dict) -> Filter:
    values = tuple(spec.get("values") or ())
    return Filter(spec["column"], spec["type"], values, tuple(spec.get("toValues") or ()),
                  case_sensitive=spec.get("caseSensitive", True) is not False)


def build_report(definition: dict, source: DataFrame) -> DataFrame:
    """A report's result on ``source``: items, row and column masks, measures."""
    schema = source.schema
    available = set(schema.fieldNames())
    needed = {x["column"] for key in ("rows", "columns", "cells", "filters")
              for x in definition.get(key) or []}
    missing = sorted(n for n in needed if n not in available)
    if missing:
        raise KeyError("missing columns: " + ", ".join(missing))
    rows = [_item(x, schema) for x in definition.get("rows") or []]
    cols = [_item(x, schema) for x in definition.get("columns") or []]
    cells = [_cell(x, k) for k, x in enumerate(definition.get("cells") or [])]
    if not cells:
        cells = [V.Cell("count", F.lit(1), "count")]
    conds = [c for c in (_filter(f).condition() for f in definition.get("filters") or [])
             if c is not None]
    cond = None
    for c in conds:
        cond = c if cond is None else cond & c
    return V.pivot_report(source, rows, cols, cells, cond,
                          definition.get("totalsPosition") or "AFTER")


RESULT_SCHEMA = "report_id bigint, report_name string, status string, result string"
# Reports planned together in one job; results of each batch are written out, so
# plans stay small however many reports are stored.
REPORTS_PER_JOB = 25


def run_saved_report(spark: SparkSession, tables_dir: str,
                     reports_per_job: int = REPORTS_PER_JOB) -> DataFrame:
    """Every stored report run on the raw table that it names (see ``run_reports``)."""
    return run_reports(read_table(spark, tables_dir, "saved_report"),
                       lambda name: read_table(spark, tables_dir, name), reports_per_job)


# Receipts grouped by what can be derived from their columns, as stored definitions.
DERIVED_REPORTS = {
    "load_date": ("ingest_timestamp", "local_date"), "load_hour": ("ingest_timestamp", "hour"),
    "load_epoch": ("ingest_timestamp", "epoch_millis"), "receipt_month": ("transaction_date", "month_short"),
    "employer_hash": ("employer", "sha256"),
}


def derived_definitions(spark: SparkSession) -> DataFrame:
    """``DERIVED_REPORTS`` in the form of the ``saved_report`` table."""
    specs = [(i, name, json.dumps({
        "datasource": "receipts", "rows": [{"column": column, "derivation": derivation}],
        "cells": [{"column": "amount", "aggregator": "count"}, {"column": "amount", "aggregator": "sum"}]}))
        for i, (name, (column, derivation)) in enumerate(DERIVED_REPORTS.items())]
    return spark.createDataFrame(specs, "report_id bigint, report_name string, spec string")


def run_derived_reports(spark: SparkSession, tables_dir: str, definitions: DataFrame | None = None) -> DataFrame:
    """Receipts and amounts by dates, time parts and hashes derived from the receipts' columns.

    Each definition has one derived row item.  One that fails gives no rows and is logged; the others run.
    """
    receipts = read_table(spark, tables_dir, "individual_contribution").withColumns({
        "transaction_date": parse_date("transaction_dt"), "amount": parse_amount("transaction_amt")})
    results = run_reports(definitions or derived_definitions(spark), {"receipts": receipts}.__getitem__)
    for row in results.where("result is null").collect():
        log.warning("report %s: %s", row["report_name"], row["status"])
    names = F.json_object_keys("result")
    fields = F.from_json("result", "map<string,string>")
    return results.where("result is not null").select(
        F.col("report_name").alias("report"), F.element_at(fields, F.element_at(names, 1)).alias("member"),
        F.element_at(fields, "count_amount_0").cast("long").alias("row_count"),
        F.element_at(fields, "sum_amount_1").cast("decimal(20,2)").alias("amount_sum"))


def run_reports(saved: DataFrame, find_source: Callable[[str], DataFrame],
                reports_per_job: int = REPORTS_PER_JOB) -> DataFrame:
    """Every stored report run on its datasource; one row per result row with the
    row as JSON, or one row with the rejection reason for an invalid report.

    Definitions stream to the driver one partition at a time; each batch of
    reports runs as one distributed job whose result (with the batch's
    rejections) is written as Parquet under the shared checkpoint folder, and
    the batches are read back together.  A report without rows gives one row with the
    status ``empty``.  If a batch fails, its reports run one by one, and those that
    fail give a row with the reason.
    """
    spark = saved.sparkSession
    root = new_work_dir(spark, "saved-reports")
    sources: dict[str, DataFrame] = {}
    results: list[tuple[int, str, DataFrame]] = []
    rejected: list[tuple] = []
    written: list[str] = []
    attempts = count()

    def write(out: DataFrame) -> str:
        path = join_path(root, f"batch-{next(attempts):06d}")
        out.write.mode("errorifexists").parquet(path)
        written.append(path)
        return path

    def run(reports: list[tuple[int, str, DataFrame]]) -> None:
        try:
            path = write(reduce(DataFrame.unionByName, [out for _, _, out in reports]))
        except Exception as exc:
            if len(reports) == 1:
                reason = str(exc).strip().split("\n")[0][:200]
                rejected.append((*reports[0][:2], f"failed: {reason}", None))
            else:
                for report in reports:
                    run([report])
            return
        found = {r["report_id"] for r in
                 spark.read.parquet(path).select("report_id").distinct().collect()}
        rejected.extend((i, name, "empty", None) for i, name, _ in reports if i not in found)

    def flush() -> None:
        if results:
            run(results)
        write(spark.createDataFrame(rejected, RESULT_SCHEMA))
        results.clear()
        rejected.clear()

    for r in saved.select("report_id", "report_name", "spec").toLocalIterator():
        try:
            definition = json.loads(r["spec"])
            name = definition.get("datasource")
            if name not in sources:
                sources[name] = find_source(name)
            out = build_report(definition, sources[name])
        except json.JSONDecodeError as exc:
            rejected.append((r["report_id"], r["report_name"], f"invalid: {exc.msg}", None))
            continue
        except (KeyError, ValueError, AttributeError, TypeError) as exc:
            rejected.append((r["report_id"], r["report_name"], f"rejected: {exc}", None))
            continue
        except Exception as exc:  # an unreadable datasource rejects only its report
            rejected.append((r["report_id"], r["report_name"],
                             f"rejected: {type(exc).__name__}", None))
            continue
        results.append((r["report_id"], r["report_name"], out.select(F.lit(r["report_id"]).cast("bigint").alias("report_id"),
                                  F.lit(r["report_name"]).alias("report_name"),
                                  F.lit("ok").alias("status"),
                                  F.to_json(F.struct(*[F.col(f"`{c}`") for c in out.columns]),
                                            {"ignoreNullFields": "false"}).alias("result"))))
        if len(results) >= reports_per_job:
            flush()
    flush()
    return spark.read.schema(RESULT_SCHEMA).parquet(*written)
