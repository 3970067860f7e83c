"""Exploration jobs over the contribution tables: profiles, samples, previews,
row numbers, unions and source access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import profile as P
from civicstar.operators.keys import source_row_number
from civicstar.sources.files import scan_parquet, scan_sql, scan_table, union_sources
from civicstar.tables import read_table

INDIVIDUAL = "individual_contribution"


def column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, non-NULL and exact distinct counts of every individual-receipt column."""
    return P.column_statistics(read_table(spark, tables_dir, INDIVIDUAL))


def summarize_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, range, approximate distinct count, NULL share of every column, with
    mean, spread and quartiles of the source row number."""
    return P.summarize(read_table(spark, tables_dir, INDIVIDUAL),
                       numeric_columns=("source_file_row_number",))


def sample_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A 1000-row sample and a 1% sample of the receipts, identified by file and line."""
    receipts = read_table(spark, tables_dir, INDIVIDUAL)
    place, row = ["source_file_name", "source_file_row_number"], [F.col("_metadata.file_name"),
                                                                  F.col("_metadata.row_index")]
    rows = P.sample_rows(receipts, 1000, "rows", seed, row).select(F.lit("rows").alias("variant"), *place)
    pct = P.sample_rows(receipts, 1, "percent", seed, row).select(F.lit("percent").alias("variant"), *place)
    return rows.unionByName(pct)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 receipts with a row number shown as '#'."""
    return P.preview(read_table(spark, tables_dir, INDIVIDUAL), 100)


def source_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free positions of the receipts from state 'CA', by file and line."""
    r = read_table(spark, tables_dir, INDIVIDUAL).where(F.col("state") == "CA") \
        .select("source_file_name", "source_file_row_number")
    return source_row_number(r, ["source_file_name", "source_file_row_number"])


def union_contribution_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual and committee contributions stacked by column name, duplicates kept."""
    ind = read_table(spark, tables_dir, INDIVIDUAL)
    cmte = read_table(spark, tables_dir, "committee_contribution")
    stacked = union_sources({"individual": ind, "committee": cmte}, "feed")
    return stacked.select("feed", *cmte.columns)


def scan_parquet_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipts opened three ways: Parquet path, catalog table and SQL text.

    The three must agree in columns and types; the SQL way is returned.
    """
    path = f"{tables_dir.rstrip('/')}/{INDIVIDUAL}.parquet"
    by_path = scan_parquet(spark, path)
    by_path.createOrReplaceTempView("individual_contribution_source")
    by_table = scan_table(spark, "individual_contribution_source")
    by_sql = scan_sql(spark, "SELECT * FROM individual_contribution_source")
    if not (by_path.schema == by_table.schema == by_sql.schema):
        raise ValueError("source schemas differ between access paths")
    return by_sql
