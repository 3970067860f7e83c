"""Exports of the analytics mart and format conversion of source tables.

Each job writes into a fresh folder under the warehouse and returns what it
wrote, read back, so the round trip itself is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.plans.model_jobs import Star
from civicstar.plans.warehouse import Warehouse
from civicstar.sinks.exports import (convert_format as convert, export_delimited as to_delimited,
                                     export_json as to_json, export_json_arrays)
from civicstar.sources.feeds import numbered_lines
from civicstar.tables import read_table


def data_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Text lines of the files under ``path`` (compressed or not), headers dropped."""
    lines = numbered_lines(spark, path, path_glob="part-*")
    if header:
        lines = lines.where(F.col("line_no") > 1)
    return lines


def export_delimited(spark: SparkSession, tables_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The mart as tab-delimited text with a header, plain and gzip; returns the
    data lines of the plain export (the gzip export holds the same lines)."""
    wh = warehouse or Warehouse.create(spark)
    summary = Star(spark, tables_dir).contribution_summary().cache()
    plain, gz = wh.export_path("summary_tsv"), wh.export_path("summary_tsv_gz")
    to_delimited(summary, plain, delimiter="\t")
    to_delimited(summary, gz, delimiter="\t", compression="gzip")
    summary.unpersist()
    return data_lines(spark, plain).select(F.col("line"))


MART_SCHEMA = (
    "committee_registry_id string, committee string, committee_state_code string, "
    "committee_state string, committee_designation string, committee_type string, "
    "committee_party string, candidate_registry_id string, candidate string, party string, "
    "office string, state_code string, state string, election_year string, "
    "incumbent_challenger string, contributor_state_code string, contributor_state string, "
    "amendment_indicator string, report_type string, transaction_type_code string, "
    "transaction_type string, entity_type string, total decimal(20,2)")


def export_json(spark: SparkSession, tables_dir: str,
                warehouse: Warehouse | None = None) -> DataFrame:
    """The mart as JSON lines and as JSON arrays; returns the line form read back."""
    wh = warehouse or Warehouse.create(spark)
    summary = Star(spark, tables_dir).contribution_summary().cache()
    lines, arrays = wh.export_path("summary_jsonl"), wh.export_path("summary_json_arrays")
    to_json(summary, lines)
    export_json_arrays(summary, arrays)
    summary.unpersist()
    return spark.read.schema(MART_SCHEMA).json(lines)


def convert_format(spark: SparkSession, tables_dir: str,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Committee contributions copied from Parquet to headed comma-delimited text,
    then read back with every column as text."""
    wh = warehouse or Warehouse.create(spark)
    source = read_table(spark, tables_dir, "committee_contribution")
    path = wh.export_path("committee_contribution_csv")
    convert(source, path, "csv", {"delimiter": ","})
    return (spark.read.option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("inferSchema", "false").csv(path)
            .select(*source.columns))
