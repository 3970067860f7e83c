"""Stored report definitions: compatibility and execution."""

import json

from pyspark.sql import functions as F

from civicstar.plans import report_jobs as R


def _source(spark):
    rows = [("CA", "IND", "10.00"), ("CA", "ORG", "5.00"), ("ny", "IND", "abc"), (None, "IND", "1")]
    return spark.createDataFrame(rows, "state string, entity_tp string, transaction_amt string")


def test_build_report(spark):
    spec = {"datasource": "x", "rows": [{"column": "state", "totals": True}],
            "columns": [{"column": "entity_tp", "derivation": "lowercase"}],
            "cells": [{"column": "transaction_amt", "aggregator": "sum", "cast": "decimal(10,2)"},
                      {"column": "transaction_amt", "aggregator": "count"}],
            "filters": [{"column": "state", "type": "notin", "values": ["NY"],
                         "caseSensitive": False}]}
    out = R.build_report(spec, _source(spark)).collect()
    by = {(r["state"], r["entity_tp__lowercase"], r["row_mask"]): r for r in out}
    assert by[("CA", "ind", 0)]["sum_transaction_amt_0"] == 10
    assert by[(None, "ind", 0)]["count_transaction_amt_1"] == 1
    assert by[(None, "ind", 1)]["sum_transaction_amt_0"] == 11
    assert ("ny", "ind", 0) not in by


def test_missing_columns_rejected(spark):
    spec = {"datasource": "x", "rows": [{"column": "nope"}], "columns": [], "cells": []}
    try:
        R.build_report(spec, _source(spark))
    except KeyError as exc:
        assert "nope" in str(exc)
    else:
        raise AssertionError("a report naming a missing column must be rejected")


def test_needed_columns(spark):
    spec = json.dumps({"rows": [{"column": "a"}], "cells": [{"column": "b"}, {"column": "a"}],
                       "filters": [{"column": "c", "type": "in", "values": [None]}]})
    df = spark.createDataFrame([(1, "r", spec), (2, "bad", '{"rows": [')],
                               "report_id long, report_name string, spec string")
    got = {r["report_id"]: sorted(r["need"]) for r in R.parsed_reports(df).select(
        "report_id", R.needed_columns(F.col("s")).alias("need")).collect()}
    assert got == {1: ["a", "b", "c"]}


def test_run_saved_report_against_brute_force(spark):
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="reports-")
    rows = [("CA", "IND", "10.00"), ("CA", "ORG", "5.00"), ("NY", "IND", "2.50"),
            (None, "IND", "1"), ("NY", "IND", "abc")]
    spark.createDataFrame(rows, "state string, entity_tp string, transaction_amt string") \
        .write.parquet(os.path.join(root, "individual_contribution.parquet"))
    good = {"datasource": "individual_contribution", "rows": [{"column": "state"}],
            "cells": [{"column": "transaction_amt", "aggregator": "sum", "cast": "decimal(10,2)"}],
            "filters": [{"column": "entity_tp", "type": "in", "values": ["IND"]}]}
    bad = {"datasource": "individual_contribution", "rows": [{"column": "nope"}]}
    # Made-up stored report definitions, one truncated.
    saved = [(1, "by state", json.dumps(good)), (2, "missing", json.dumps(bad)),
             (3, "broken", '{"rows": [')]
    spark.createDataFrame(saved, "report_id long, report_name string, spec string") \
        .withColumn("created_at", F.current_timestamp()) \
        .write.parquet(os.path.join(root, "saved_report.parquet"))
    out = R.run_saved_report(spark, root, reports_per_job=1).collect()
    status = {r["report_id"]: r["status"] for r in out}
    assert status[2].startswith("rejected") and status[3].startswith("invalid")
    sums = {}
    for r in out:
        if r["report_id"] == 1:
            obj = json.loads(r["result"])
            sums[obj["state"]] = obj["sum_transaction_amt_0"]
    expect = {}
    for state, entity, amt in rows:
        if entity == "IND":
            try:
                value = float(amt)
            except ValueError:
                value = None
            if value is not None:
                expect[state] = expect.get(state, 0.0) + value
    assert {k: float(v) for k, v in sums.items()} == expect


def test_a_failing_definition_leaves_the_other_derived_reports(spark, tables):
    from civicstar.plans.report_jobs import derived_definitions, run_derived_reports
    bad = spark.createDataFrame([(9, "bad", '{"datasource": "receipts", "rows": [{"column": "nowhere"}]}')],
                                "report_id bigint, report_name string, spec string")
    rows = run_derived_reports(spark, tables("odd"), derived_definitions(spark).unionByName(bad)).collect()
    assert {r["report"] for r in rows} == {"load_date", "load_hour", "load_epoch", "receipt_month", "employer_hash"}
    total = spark.read.parquet(f"{tables('odd')}/individual_contribution.parquet").count()
    assert sum(r["row_count"] for r in rows) == 5 * total
