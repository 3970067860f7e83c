"""Values at the edge of what the operators take: long, rounded, folded, empty and failing ones."""

import json

from pyspark.sql import functions as F

from civicstar.functions import hashes
from civicstar.operators.clean import parse_amount
from civicstar.operators.profile import sample_rows, summarize
from civicstar.plans.analysis_jobs import pivot_flip
from civicstar.plans.report_jobs import run_saved_report
from civicstar.session import new_work_dir
from civicstar.sources.feeds import WELL_FORMED


def test_long_quoted_fields_are_well_formed(spark):
    lines = [('a|"' + "x" * 100_000 + '"|b',), ('"' + '""' * 50_000 + '"',)]
    df = spark.createDataFrame(lines, "line string")
    assert df.where(F.col("line").rlike(WELL_FORMED)).count() == 2


def test_amounts_are_rounded_once(spark):
    df = spark.createDataFrame([("1.00499999999999",), ("1.005",), ("-1.005",), ("7",)], "a string")
    assert [str(r[0]) for r in df.select(parse_amount("a")).collect()] == ["1.00", "1.01", "-1.01", "7.00"]


def test_maps_hash_by_their_entries(spark):
    df = spark.sql("select map('a', 1, 'b', 2) a, map('b', 2, 'a', 1) b")
    row = df.select(hashes.value_hash("a", True), hashes.value_hash("b", True)).first()
    assert row[0] == row[1]


def test_summary_of_an_empty_table(spark):
    rows = summarize(spark.createDataFrame([], "a string, b long"), ("b",)).collect()
    assert [(r["count"], r["null_percentage"]) for r in rows] == [(0, None)] * 2


def test_samples_do_not_depend_on_splits(spark):
    df = spark.range(5000).selectExpr("id % 4000 as id")
    for size, unit in ((200, "rows"), (5, "percent")):
        one = sorted(r[0] for r in sample_rows(df.repartition(3), size, unit).collect())
        two = sorted(r[0] for r in sample_rows(df.repartition(7, "id"), size, unit).collect())
        assert one == two and one


def test_flipped_crosstab_can_be_written(spark, odd_dir):
    out = f"{new_work_dir(spark, 'flip')}/crosstab"
    flipped = pivot_flip(spark, odd_dir)
    flipped.write.parquet(out)
    assert {"ca", "CA"} <= set(flipped.columns) or len(flipped.columns) > 1


def test_every_stored_report_gives_a_row(spark):
    root = new_work_dir(spark, "reports")
    cell = [{"column": "n", "aggregator": "sum"}]
    fail = [{"column": "day", "derivation": "year"}]
    specs = [{"datasource": "points", "rows": [{"column": "k"}], "cells": cell},
             {"datasource": "points", "rows": [{"column": "k"}], "cells": cell,
              "filters": [{"column": "k", "type": "in", "values": ["none such"]}]},
             {"datasource": "points", "rows": fail, "cells": cell}]
    spark.createDataFrame([(i, f"r{i}", json.dumps(s)) for i, s in enumerate(specs)],
                          "report_id long, report_name string, spec string").write.parquet(
        f"{root}/saved_report.parquet")
    spark.createDataFrame([("a", 1, "not a date"), ("b", 2, "2020")], "k string, n long, day string"
                          ).write.parquet(f"{root}/points.parquet")
    rows = run_saved_report(spark, root).collect()
    status = {r["report_id"]: r["status"] for r in rows}
    assert len(rows) >= 4 and status[0] == "ok" and set(status) == {0, 1, 2}
    assert status[1] != "ok"
