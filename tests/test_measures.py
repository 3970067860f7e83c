"""Aggregators against known vectors and brute-force computations."""

import math

import numpy as np

from civicstar.operators import measures as A
from civicstar.operators.medians import median_and_mad

VALUES = [1, 2, 2, 5, 11, None]


def _one(spark, *aggs):
    df = spark.createDataFrame([(v,) for v in VALUES], "x int")
    return df.agg(*aggs).first()


def test_moments_vector(spark):
    r = _one(spark, A.agg_skewness("x"), A.agg_kurtosis("x"), A.agg_geomean("x"),
             A.agg_stdev("x"), A.agg_variance("x"), A.agg_median("x"))
    assert math.isclose(r[0], 1.592776, rel_tol=1e-6)
    assert math.isclose(r[1], 2.265051, rel_tol=1e-6)
    assert math.isclose(r[2], 2.940929, rel_tol=1e-6)
    xs = np.array([1, 2, 2, 5, 11], dtype=float)
    assert math.isclose(r[3], xs.std(ddof=1)) and math.isclose(r[4], xs.var(ddof=1))
    assert r[5] == 2.0


def test_small_groups_are_null(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,)], "x double")
    r = df.agg(A.agg_skewness("x"), A.agg_kurtosis("x")).first()
    assert r[0] is None and r[1] is None
    r = spark.createDataFrame([(1.0,), (2.0,)], "x double").agg(A.agg_skewness("x")).first()
    assert r[0] is None


def test_geomean_rules(spark):
    df = spark.createDataFrame([(0.0,), (4.0,)], "x double")
    assert df.agg(A.agg_geomean("x")).first()[0] == 0.0
    df = spark.createDataFrame([(-1.0,), (4.0,)], "x double")
    assert df.agg(A.agg_geomean("x")).first()[0] is None
    assert df.agg(A.agg_positive_geomean("x")).first()[0] == 4.0


def test_entropy_histogram_median_mad(spark):
    df = spark.createDataFrame([("g", v) for v in VALUES], "g string, x int")
    counts = A.value_counts(df, ["g"], "x")
    assert math.isclose(A.entropy_from_counts(counts, ["g"]).first()["entropy"], 1.921928,
                        rel_tol=1e-6)
    assert A.histogram_from_counts(counts, ["g"]).first()["histogram"] == \
        {1: 1, 2: 2, 5: 1, 11: 1}
    mm = median_and_mad(A.value_counts(df, ["g"], "x"), ["g"]).first()
    assert mm["median"] == 2.0 and mm["mad"] == 1.0


def test_median_mad_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(f"g{int(k)}", float(v)) for k, v in zip(rng.integers(0, 4, 400),
                                                     rng.integers(-50, 50, 400))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: (r["median"], r["mad"]) for r in median_and_mad(A.value_counts(df, ["g"], "x"), ["g"]).collect()}
    for g in {r[0] for r in rows}:
        xs = np.array([v for k, v in rows if k == g])
        med = float(np.median(xs))
        assert got[g] == (med, float(np.median(np.abs(xs - med))))


def test_mode_ties_lowest(spark):
    df = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", "b"), ("g", "a"), ("g", None)],
                               "g string, s string")
    assert A.mode_from_counts(A.value_counts(df, ["g"], "s"), ["g"]).first()["mode"] == "a"
    assert df.agg(A.agg_mode("s")).first()[0] == "a"


def test_list_and_unique_keep_null(spark):
    r = _one(spark, A.agg_list("x"), A.agg_unique_values("x"))
    assert sorted(r[0], key=lambda v: (v is None, v)) == [1, 2, 2, 5, 11, None]
    assert r[1] == [1, 2, 5, 11, None]


def test_boolean_aggregators(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,)], "b boolean")
    r = df.agg(A.agg_and("b"), A.agg_or("b"), A.agg_count_true("b"),
               A.agg_count_false("b")).first()
    assert tuple(r) == (False, True, 2, 1)
    assert df.agg(A.agg_count(), A.agg_count("b"), A.agg_distinct_count("b")).first()[:] == \
        (4, 3, 2)
