"""Surrogate keys: gap-free, independent of partitioning, ties and NULLs last."""

from pyspark.sql import functions as F

from civicstar.operators.keys import surrogate_key, with_total_count


def test_gap_free_and_ordered(spark):
    rows = [(f"k{i % 37:02d}", i) for i in range(1000)] + [(None, 5000), (None, 5001)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    out = surrogate_key(df, ["k", "v"], num_ranges=5).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r["id"])
    expect = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [(r["k"], r["v"]) for r in by_id] == expect


def test_independent_of_partitioning(spark):
    rows = [(f"s{i:04d}", i % 3) for i in range(500)]
    a = surrogate_key(spark.createDataFrame(rows, "s string, c int").repartition(3),
                      ["s", "c"], num_ranges=2)
    b = surrogate_key(spark.createDataFrame(rows, "s string, c int").repartition(11),
                      ["s", "c"], num_ranges=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_start_and_empty(spark):
    df = spark.createDataFrame([("b",), ("a",)], "x string")
    out = {r["x"]: r["id"] for r in surrogate_key(df, ["x"], start=2).collect()}
    assert out == {"a": 2, "b": 3}
    empty = spark.createDataFrame([], "x string")
    assert surrogate_key(empty, ["x"]).count() == 0


def test_exact_repeats_get_consecutive_ids(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)], "x string")
    out = sorted((r["id"], r["x"]) for r in surrogate_key(df, ["x"]).collect())
    assert out == [(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, "a"), (6, "b")]


def test_total_count(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v int")
    assert {r["total_count"] for r in with_total_count(df).collect()} == {7}


def test_no_single_partition_window(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 10)
    plan = surrogate_key(df, ["k", "id"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_rows_stored_by_a_column_need_no_second_shuffle(spark):
    rows = [(f"k{i % 91:02d}", ("2020", "2024", "", None)[i % 4]) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, cycle string").repartition(5)
    keyed = surrogate_key(df, ["k", "cycle"], num_ranges=6, store_by="cycle")
    assert "Exchange hashpartitioning" not in (plan := keyed._jdf.queryExecution().executedPlan().toString())
    assert "Exchange rangepartitioning" not in plan
    assert sorted(map(str, keyed.collect())) == sorted(map(str, surrogate_key(df, ["k", "cycle"]).collect()))
