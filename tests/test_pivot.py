"""Grouping sets, totals masks and ordering, crosstabs, grids and pages."""

from decimal import Decimal

from pyspark.sql import functions as F

from civicstar.operators import pivot as V


def _abv(spark):
    return spark.createDataFrame([(1, "x", 1), (1, None, 2), (2, "x", 3)],
                                 "a int, b string, v int")


def test_subtotals_fixture(spark):
    out = V.pivot_totals(_abv(spark), [V.Item("a", totals=True), V.Item("b", totals=True)], [],
                         [F.sum("v").alias("s")]).collect()
    assert [tuple(r) for r in out] == [
        (1, None, 0, 2), (1, "x", 0, 1), (1, None, 1, 3), (2, "x", 0, 3), (2, None, 1, 3),
        (None, None, 3, 6)]


def test_totals_before(spark):
    out = V.pivot_totals(_abv(spark), [V.Item("a", totals=True)], [], [F.sum("v").alias("s")],
                         position="BEFORE").collect()
    assert [tuple(r) for r in out] == [(None, 1, 6), (1, 0, 3), (2, 0, 3)]


def test_axis_sets_rule():
    rows = [V.Item("a"), V.Item("b", totals=True), V.Item("c")]
    cols = [V.Item("x", totals=True)]
    assert V.axis_sets(rows) == [["a"], ["a", "b", "c"]]
    assert V.grouping_sets(rows, cols) == [["a"], ["a", "x"], ["a", "b", "c"],
                                           ["a", "b", "c", "x"]]


def test_cross_totals_equal_direct_aggregates(spark):
    df = spark.createDataFrame([(e, a, i) for i, (e, a) in enumerate(
        [("I", "N"), ("I", "A"), (None, "N"), ("C", None), ("I", "N")])], "e string, a string, v int")
    out = V.pivot_totals(df, [V.Item("e", totals=True)], [V.Item("a", totals=True)],
                         [F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")],
                         mask_names=("row_mask", "column_mask")).collect()
    corner = [r for r in out if r["row_mask"] == 1 and r["column_mask"] == 1]
    assert len(corner) == 1 and corner[0]["s"] == 10 and corner[0]["n"] == 5
    null_member = [r for r in out if r["e"] is None and r["row_mask"] == 0 and r["column_mask"] == 1]
    assert null_member[0]["s"] == 2


def test_wide_keeps_case_distinct_members(spark):
    df = spark.createDataFrame([("2020", "CA", Decimal("1.00")), ("2020", "ca", Decimal("2.00")),
                                ("2022", None, Decimal("3.00"))], "y string, s string, v decimal(10,2)")
    wide = V.pivot_wide(df, ["y"], "s", "v")
    assert wide.columns == ["y", "␀", "CA", "ca"]
    rows = [tuple(r) for r in wide.collect()]
    assert rows == [("2020", None, Decimal("1.00"), Decimal("2.00")),
                    ("2022", Decimal("3.00"), None, None)]


def test_densify_and_page(spark):
    cells = spark.createDataFrame([(None, "2020", 3), ("I", "2022", 1)], "e string, y string, n long")
    rows = cells.select("e").distinct()
    cols = cells.select("y").distinct()
    grid = V.densify_cells(cells, ["e"], ["y"], rows, cols).collect()
    assert sorted((r["e"] or "", r["y"], r["n"]) for r in grid) == [
        ("", "2020", 3), ("", "2022", None), ("I", "2020", None), ("I", "2022", 1)]
    df = spark.range(10).withColumn("k", F.col("id") % 5)
    assert [r["id"] for r in V.page(df, [F.col("id").desc()], offset=2, limit=3).collect()] == \
        [7, 6, 5]


def test_report_with_holistic_measures_under_totals(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 10.0), (None, 4.0)],
                               "g string, x double")
    cells = [V.Cell("med", F.col("x"), "median"), V.Cell("mad", F.col("x"), "mad"),
             V.Cell("ent", F.col("g"), "entropy")]
    out = {(r["g"], r["row_mask"]): r for r in
           V.pivot_report(df, [V.Item("g", totals=True)], [], cells).collect()}
    assert out[("a", 0)]["med"] == 2.0 and out[("a", 0)]["mad"] == 1.0
    total = out[(None, 1)]
    assert total["med"] == 3.5 and total["mad"] == 1.5
    assert abs(total["ent"] - 0.9182958340544896) < 1e-9
    assert out[(None, 0)]["ent"] == 0.0


def test_total_label_sort_and_picklist(spark):
    out = V.pivot_totals(_abv(spark), [V.Item("a", totals=True)], [], [F.sum("v").alias("s")])
    labels = [r[0] for r in out.select(V.total_label("a", "totals_mask", 1)).collect()]
    assert labels == ["1", "2", "Total"]
    df = spark.createDataFrame([("Retired",), ("RETIRED",), ("x",), (None,), ("Retired",)],
                               "o string")
    pick = [tuple(r) for r in V.value_picklist(df, "o", "retired").collect()]
    assert pick == [("RETIRED", 1), ("Retired", 2)]
    arr = spark.createDataFrame([(["a", "b"],), (["a"],)], "t array<string>")
    assert [tuple(r) for r in V.value_picklist(arr, "t").collect()] == [("a", 2), ("b", 1)]
    srt = V.sort_axis(_abv(spark), ["b", "a"], nulls="LAST").collect()
    assert [(r["a"], r["b"]) for r in srt] == [(1, "x"), (2, "x"), (1, None)]


def test_median_of_dates_and_text_in_a_report(spark):
    df = spark.createDataFrame([("a", "2024-03-01", "x"), ("a", "2024-03-04", "z"), ("b", "2024-05-01", None),
                                (None, None, "y")], "g string, d string, t string")
    cells = [V.Cell("day", F.to_date("d"), "median"), V.Cell("text", F.col("t"), "median")]
    out = {(r["g"], r["row_mask"]): (r["day"] and r["day"].isoformat(), r["text"]) for r in
           V.pivot_report(df, [V.Item("g", totals=True)], [], cells).collect()}
    assert out == {("a", 0): ("2024-03-02", "x"), ("b", 0): ("2024-05-01", None), (None, 0): (None, "y"),
                   (None, 1): ("2024-03-04", "y")}


def test_crosstab_of_two_items_and_measures(spark):
    from collections import defaultdict
    rows = [("CA", "2020", "IND", 1), ("ca", "2020", None, 2), (None, "2022", "Total", 3), ("CA", "2022", "IND", 4),
            ("CA", "2020", "IND", 5), ("CA", "2020", "\u2400", 6)]
    df = spark.createDataFrame(rows, "s string, y string, e string, v long")
    out = V.crosstab(df, [V.Item("s", totals=True)], [V.Item("y", totals=True), V.Item("e", totals=True)],
                     [F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")])
    names = ["2020_\u2400", "2020_IND", '2020_"\u2400"', "2020_Total", "2022_IND", '2022_"Total"', "2022_Total", "Total"]
    assert out.columns == ["s", "row_mask"] + [f"{name}_{m}" for name in names for m in ("n", "v")]
    cells = defaultdict(lambda: (None, None))
    for state, year, kind, value in rows:
        member = "\u2400" if kind is None else f'"{kind}"' if kind in ("Total", "\u2400") else kind
        for row in ((state, 0), (None, 1)):
            for name in (f"{year}_{member}", f"{year}_Total", "Total"):
                n, v = cells[row, name]
                cells[row, name] = (n or 0) + 1, (v or 0) + value
    expected = [(*row, *[x for name in names for x in cells[row, name]])
                for row in ((None, 0), ("CA", 0), ("ca", 0), (None, 1))]
    assert [tuple(r) for r in out.collect()] == expected


def test_crosstab_report_holds_every_receipt(spark, tables):
    from civicstar.plans import analysis_jobs
    rows = analysis_jobs.crosstab_report(spark, tables("sf0.001")).collect()
    assert rows[-1]["state"] == "Total" and rows[-1]["is_total"]
    total = spark.read.parquet(f"{tables('sf0.001')}/individual_contribution.parquet").count()
    assert rows[-1]["Total_receipts"] == total == sum(r["Total_receipts"] for r in rows[:-1])


def test_modes_of_reports_are_taken_from_counts(spark):
    rows = [("a", 2), ("a", 2), ("a", 1), ("b", 1), ("b", 3), ("c", None), (None, 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = V.pivot_report(df, [V.Item("g", totals=True)], [], [V.Cell("m", F.col("v"), "mode")])
    # Ties go to the lowest value; a group without values has no mode.
    assert {(r["g"], r["row_mask"]): r["m"] for r in out.collect()} == {
        ("a", 0): 2, ("b", 0): 1, ("c", 0): None, (None, 0): 3, (None, 1): 1}
    # The aggregate ``mode`` would hold all distinct values of a group in one task.
    assert "mode(" not in out._jdf.queryExecution().optimizedPlan().toString()
