"""Each data-quality check passes on clean rows and catches a planted fault."""

from civicstar.operators import quality as Q


def test_checks_catch_planted_faults(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id int, code string")
    child = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    assert Q.check_not_null(dim, "id").count() == 1
    assert [r["id"] for r in Q.check_unique(dim, "id").collect()] == [2]
    assert Q.check_unique(dim, "code").count() == 0
    assert [r["k"] for r in Q.check_relationship(child, "k", dim, "id").collect()] == [3]
    pairs = spark.createDataFrame([("x", None), ("x", None), ("x", "1")], "k string, c string")
    rep = Q.check_unique_combination(pairs, ["k", "c"]).collect()
    assert len(rep) == 1 and rep[0]["n_records"] == 2
    assert Q.check_rowcount(dim, dim).count() == 0
    assert Q.check_rowcount(dim, child).first()[:] == (4, 3)
    assert Q.check_rowcount_with_default(dim, child).count() == 0


def test_failure_report(spark):
    df = spark.createDataFrame([(1,), (1,)], "id int")
    checks = [Q.Check("m", "unique", "id", Q.check_unique(df, "id")),
              Q.Check("m", "not_null", "id", Q.check_not_null(df, "id"))]
    rows = {(r["test"], r["failures"]) for r in Q.failures(spark, checks).collect()}
    assert rows == {("unique", 1), ("not_null", 0)}
