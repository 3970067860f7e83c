"""The filter truth table, including the NULL rules of each filter type."""

from civicstar.operators import filters as FL


def _kept(spark, cond, rows, schema="v int"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.where(cond).collect()]


def test_scalar_filters(spark):
    rows = [1, 2, 3, None]
    assert _kept(spark, FL.filter_in("v", [1]), rows) == [1]
    assert _kept(spark, FL.filter_in("v", [1, None]), rows) == [1, None]
    assert _kept(spark, FL.filter_not_in("v", [1]), rows) == [2, 3, None]
    assert _kept(spark, FL.filter_not_in("v", [1, None]), rows) == [2, 3]
    assert _kept(spark, FL.filter_like("v", ["1%"]), rows) == [1]
    assert _kept(spark, FL.filter_not_like("v", ["1%"]), rows) == [2, 3, None]
    assert _kept(spark, FL.filter_between("v", [(1, 2)]), rows) == [1, 2]
    assert _kept(spark, FL.filter_not_between("v", [(1, 2)]), rows) == [3]


def test_array_filters(spark):
    rows = [[1, 2], [1, None], [], None]
    s = "v array<int>"
    assert _kept(spark, FL.filter_has_any("v", [2]), rows, s) == [[1, 2]]
    assert _kept(spark, FL.filter_not_has_any("v", [2]), rows, s) == [[1, None], []]
    assert _kept(spark, FL.filter_has_all("v", [1, 2]), rows, s) == [[1, 2]]
    assert _kept(spark, FL.filter_not_has_all("v", [1, 2]), rows, s) == [[1, None], []]


def test_case_free_and_literal_backslash(spark):
    rows = ["Self-employed", "SELF", "x\\y", None]
    s = "v string"
    assert _kept(spark, FL.filter_like("v", ["self%"], ignore_case=True), rows, s) == \
        ["Self-employed", "SELF"]
    assert _kept(spark, FL.filter_like("v", ["x\\y"]), rows, s) == ["x\\y"]
    assert _kept(spark, FL.contains_any("v", ["ELF"]), rows, s) == ["Self-employed", "SELF"]


def test_filter_spec_disabled_values_and_pairs(spark):
    rows = [1, 5, 9, None]
    f = FL.Filter("v", "between", (1, 8), (2, 9), enabled=(False, True))
    assert _kept(spark, f.condition(), rows) == [9]
    assert FL.Filter("v", "in", (1,), enabled=(False,)).condition() is None
