"""Per-row array statistics against brute force, with NULL and empty arrays."""

import math

import numpy as np

from civicstar.functions import arrays as N

ARRAYS = [[1.0, 2.0, 2.0, 5.0, 11.0, None], [], None, [3.0], [-1.0, 4.0], [0.0, 2.0, 8.0, 8.0]]


def _df(spark):
    return spark.createDataFrame([(i, a) for i, a in enumerate(ARRAYS)], "id int, a array<double>")


def test_shape_stats(spark):
    r = _df(spark).select("id", N.array_length("a"), N.array_sorted("a"), N.array_unique("a"),
                          N.array_sum("a"), N.array_avg("a")).collect()
    assert tuple(r[0])[1:] == (6, [1.0, 2.0, 2.0, 5.0, 11.0, None], [1.0, 2.0, 5.0, 11.0], 21.0, 4.2)
    assert tuple(r[1])[1:] == (0, [], [], None, None)
    assert tuple(r[2])[1:] == (None, None, None, None, None)


def test_moment_stats_brute_force(spark):
    out = {r["id"]: r for r in N.with_moment_stats(_df(spark), "a", ["id"]).collect()}
    xs = np.array([1, 2, 2, 5, 11], dtype=float)
    assert math.isclose(out[0]["stdev"], xs.std(ddof=1))
    assert math.isclose(out[0]["skewness"], 1.592776, rel_tol=1e-6)
    assert math.isclose(out[0]["kurtosis"], 2.265051, rel_tol=1e-6)
    assert math.isclose(out[0]["geomean"], 2.940929, rel_tol=1e-6)
    assert out[3]["stdev"] is None and math.isclose(out[3]["geomean"], 3.0)
    assert out[4]["geomean"] is None and out[5]["geomean"] == 0.0
    assert out[1]["variance"] is None and out[2]["geomean"] is None


def test_distribution_stats_brute_force(spark):
    out = {r["id"]: r for r in N.with_distribution_stats(_df(spark), "a", ["id"]).collect()}
    assert (out[0]["median"], out[0]["mad"], out[0]["mode"]) == (2.0, 1.0, 2.0)
    assert math.isclose(out[0]["entropy"], 1.921928, rel_tol=1e-6)
    assert (out[1]["median"], out[1]["mode"], out[1]["entropy"]) == (None, None, 0.0)
    assert (out[5]["median"], out[5]["mode"]) == (5.0, 8.0)
    assert out[4]["mode"] == -1.0
    assert (out[2]["median"], out[2]["mode"], out[2]["entropy"]) == (None, None, 0.0)


def test_boolean_stats(spark):
    df = spark.createDataFrame([(1, [True, None, False]), (2, []), (3, None), (4, [None])],
                               "id int, f array<boolean>")
    stats = N.array_boolean_stats("f")
    r = {x["id"]: tuple(x)[1:] for x in df.select("id", *[v.alias(k) for k, v in stats.items()]).collect()}
    assert r == {1: (False, True, 1, 1), 2: (True, False, 0, 0), 3: (None, None, None, None),
                 4: (True, False, 0, 0)}


def test_maps(spark):
    df = spark.createDataFrame([({"b": "2", "a": "1"},), ({},), (None,)], "m map<string,string>")
    r = df.select(N.map_entry_count("m"), N.map_keyset("m"), N.map_valuelist("m")).collect()
    assert tuple(r[0]) == (2, ["a", "b"], ["1", "2"])
    assert tuple(r[1]) == (0, [], []) and r[2][0] is None
