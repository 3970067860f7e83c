"""Receipt jobs against their reference SQL, and the cases that need several tasks."""

import random
from collections import defaultdict

import pytest

from civicstar.operators.medians import middle_values
from civicstar.plans import receipt_jobs
from tests.support import oracle_sql

JOBS = ("amendment_chains", "net_receipts_mart", "receipt_midpoints", "committee_history", "audit_raw_loads",
        "candidate_funding", "unmatched_codes")


def test_middle_values_of_a_group_over_many_tasks(spark):
    rng = random.Random(1)
    rows = [(None if i % 3 else i % 5, rng.choice((None, *"abcdefgh")) if i % 2 else f"{rng.random()}")
            for i in range(4001)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = {(key, len(v), sorted(v)[(len(v) - 1) // 2], sorted(v)[len(v) // 2]) for key, v in groups.items()}
    found = middle_values(spark.createDataFrame(rows, "k int, v string"), ["k"], "v").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert middle_values(spark.createDataFrame([(5,), (1,), (None,)], "v int"), [], "v").collect() == [(2, 1, 5)]


def test_gaps_that_reach_over_chunks(spark):
    lines = [n for n in range(3, 100) if n not in range(18, 43) and n != 60] + [7]
    rows = [("t", "f", "2024", n, None) for n in lines]
    found = receipt_jobs.audit_lines(spark.createDataFrame(
        rows, "table_name string, source_file_name string, source_file_year string, source_file_row_number long, "
              "ingest_timestamp timestamp_ntz"), chunk_lines=10).drop("load_date").collect()
    assert [tuple(r) for r in found] == [("t", "f", "2024", 72, 71, 1, 28, 25, "repeated")]


def test_receipts_without_transaction_id_are_chains_of_their_own(spark):
    rows = [("t", "f", i, "2024", "C1", "Q1", None if i % 2 else "", "9", "1") for i in range(50)]
    rows += [("t", "f", 100 + i, "2024", "C1", None, "T", number, str(i)) for i, number in
             enumerate(("101500", "99120", "x", "0099121", None))]
    found = receipt_jobs.chain_amendments(spark.createDataFrame(
        rows, "source_table string, source_file_name string, source_file_row_number long, source_file_year string, "
              "cmte_id string, rpt_tp string, tran_id string, file_num string, transaction_amt string")).collect()
    assert all(r["versions"] == 1 and r["kept"] for r in found if not r["tran_id"])
    chain = sorted((r["position"], r["file_num"], r["kept"], r["change"]) for r in found if r["tran_id"])
    assert [c[1] for c in chain] == ["x", None, "99120", "0099121", "101500"]
    assert [c[2] for c in chain] == [False] * 4 + [True] and chain[0][3] is None and chain[-1][3] == -3
