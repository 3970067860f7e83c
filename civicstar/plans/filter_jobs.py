"""Filter variants over the individual receipts, each row tagged with the
variants it passes.

All variants are evaluated in one scan: a row carries the array of variant
names it passes and is exploded once per name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import filters as FL
from civicstar.tables import read_table

ROW_ID = ("source_file_name", "source_file_row_number")


def tag_variants(df: DataFrame, variants: dict[str, Column],
                 keep: tuple[str, ...] = ROW_ID) -> DataFrame:
    """One row per (input row, variant it passes): ``variant`` plus ``keep``."""
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in variants.items()]),
                    lambda x: x.isNotNull())
    return df.select(F.explode(tags).alias("variant"), *keep)


def filter_in_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State list filters: in, in with NULL, not in, not in with NULL."""
    r = read_table(spark, tables_dir, "individual_contribution")
    s = F.col("state")
    return tag_variants(r, {
        "in": FL.filter_in(s, ["CA", "NY"]),
        "in_null": FL.filter_in(s, ["CA", "NY", None]),
        "not_in": FL.filter_not_in(s, ["CA", "NY"]),
        "not_in_null": FL.filter_not_in(s, ["CA", "NY", None]),
    })


def filter_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer patterns (case-sensitive, negated, case-free) and a pattern on a
    number cast to text."""
    r = read_table(spark, tables_dir, "individual_contribution")
    e = F.col("employer")
    pats = ["SELF%", "%HOSPITAL"]
    return tag_variants(r, {
        "like": FL.filter_like(e, pats),
        "not_like": FL.filter_not_like(e, pats),
        "like_nocase": FL.filter_like(e, pats, ignore_case=True),
        "like_number": FL.filter_like(F.col("source_file_row_number"), ["1%"]),
    })


def filter_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusive text ranges on zip code (and negated) and on the cycle."""
    r = read_table(spark, tables_dir, "individual_contribution")
    z = F.col("zip_code")
    zips = [("10000", "19999"), ("90000", "96999")]
    return tag_variants(r, {
        "between": FL.filter_between(z, zips),
        "not_between": FL.filter_not_between(z, zips),
        "cycle_between": FL.filter_between(F.col("source_file_year"), [("2016", "2020")]),
    })
