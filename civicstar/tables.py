"""Feed definitions and table access.

The five bulk feeds are headerless pipe-delimited files with fixed, positional
columns.  Every feed column is text; loading adds four lineage columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINEAGE_FIELDS = [
    T.StructField("ingest_timestamp", T.TimestampNTZType()),
    T.StructField("source_file_name", T.StringType()),
    T.StructField("source_file_row_number", T.LongType()),
    T.StructField("source_file_year", T.StringType()),
]
LINEAGE_COLUMNS = [f.name for f in LINEAGE_FIELDS]


@dataclass(frozen=True)
class Feed:
    """One bulk feed: its raw table, the archive/file prefix and its columns."""

    table: str
    prefix: str
    columns: tuple[str, ...]
    title: str

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType(self.text_schema().fields + LINEAGE_FIELDS)


# Column order of each feed as published by the data provider.
CANDIDATE = Feed("candidate", "cn", (
    "cand_id", "cand_name", "cand_pty_affiliation", "cand_election_yr", "cand_office_st",
    "cand_office", "cand_office_district", "cand_ici", "cand_status", "cand_pcc",
    "cand_st1", "cand_st2", "cand_city", "cand_st", "cand_zip"), "Candidate master")
COMMITTEE = Feed("committee", "cm", (
    "cmte_id", "cmte_nm", "tres_nm", "cmte_st1", "cmte_st2", "cmte_city", "cmte_st",
    "cmte_zip", "cmte_dsgn", "cmte_tp", "cmte_pty_affiliation", "cmte_filing_freq",
    "org_tp", "connected_org_nm", "cand_id"), "Committee master")
CANDIDATE_COMMITTEE = Feed("candidate_committee", "ccl", (
    "cand_id", "cand_election_yr", "link_election_yr", "cmte_id", "cmte_tp", "cmte_dsgn",
    "linkage_id"), "Candidate-committee linkages")
COMMITTEE_CONTRIBUTION = Feed("committee_contribution", "pas2", (
    "cmte_id", "amndt_ind", "rpt_tp", "transaction_pgi", "image_num", "transaction_tp",
    "entity_tp", "name", "city", "state", "zip_code", "employer", "occupation",
    "transaction_dt", "transaction_amt", "other_id", "cand_id", "tran_id", "file_num",
    "memo_cd", "memo_text", "sub_id"), "Contributions from committees to candidates")
INDIVIDUAL_CONTRIBUTION = Feed("individual_contribution", "indiv", (
    "cmte_id", "amndt_ind", "rpt_tp", "transaction_pgi", "image_num", "transaction_tp",
    "entity_tp", "name", "city", "state", "zip_code", "employer", "occupation",
    "transaction_dt", "transaction_amt", "other_id", "tran_id", "file_num", "memo_cd",
    "memo_text", "sub_id"), "Contributions by individuals")

FEEDS = (CANDIDATE, COMMITTEE, CANDIDATE_COMMITTEE, COMMITTEE_CONTRIBUTION,
         INDIVIDUAL_CONTRIBUTION)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}

# Two-year election cycles covered by the bulk data.
FIRST_CYCLE = 2000
LAST_CYCLE = 2026


def cycles(start: int = FIRST_CYCLE, end: int = LAST_CYCLE) -> list[str]:
    return [str(y) for y in range(start, end + 1, 2)]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
