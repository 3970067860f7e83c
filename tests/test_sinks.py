"""Sinks: versioned full refresh, partition swap, exports and their round trips."""

import json
import os
from decimal import Decimal


from civicstar.plans.export_jobs import data_lines
from civicstar.session import new_work_dir
from civicstar.sinks import exports as X
from civicstar.sinks import tables as T


def test_full_refresh_replaces_and_keeps_comments(spark):
    root = new_work_dir(spark, "refresh")
    T.ensure_database(spark, "sinktest", root + "/db")
    df = spark.createDataFrame([(1, "2020"), (2, "2022")], "id long, cycle string")
    T.full_refresh(df, "sinktest.t", root + "/t", partition_by=("cycle",),
                   table_comment="a table", column_comments={"id": "the key"})
    T.full_refresh(df.where("id = 2"), "sinktest.t", root + "/t", partition_by=("cycle",))
    assert [r["id"] for r in spark.table("sinktest.t").collect()] == [2]
    T.full_refresh(df, "sinktest.t", root + "/t", partition_by=("cycle",),
                   column_comments={"id": "the key"})
    assert sorted(r["id"] for r in spark.table("sinktest.t").collect()) == [1, 2]
    desc = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE sinktest.t").collect()}
    assert desc["id"] == "the key"


def test_replace_partition_leaves_others(spark):
    root = new_work_dir(spark, "swap")
    T.ensure_database(spark, "sinktest2", root + "/db")
    df = spark.createDataFrame([(1, "2020"), (2, "2022"), (3, "2022")], "id long, cycle string")
    T.full_refresh(df, "sinktest2.t", root + "/t", partition_by=("cycle",))
    new = spark.createDataFrame([(9,)], "id long")
    for _ in range(2):
        T.replace_partition(new, "sinktest2.t", root + "/t", {"cycle": "2022"})
    got = sorted((r["id"], r["cycle"]) for r in spark.table("sinktest2.t").collect())
    assert got == [(1, "2020"), (9, "2022")]


def test_exports_round_trip(spark):
    root = new_work_dir(spark, "exports")
    # Made-up values with tabs, quotes and line breaks.
    df = spark.createDataFrame([("a\tb", None, Decimal("1.50")), ('say "x"', "", Decimal("-2.00")),
                                (" pad ", "c", Decimal("0.00"))],
                               "s string, t string, total decimal(20,2)")
    assert X.export_parquet(df, root + "/pq") == 3
    assert sorted(map(tuple, spark.read.parquet(root + "/pq").collect())) == \
        sorted(map(tuple, df.collect()))
    X.export_delimited(df, root + "/tsv")
    X.export_delimited(df, root + "/tsvgz", compression="gzip")
    plain = sorted(r["line"] for r in data_lines(spark, root + "/tsv").collect())
    gz = sorted(r["line"] for r in data_lines(spark, root + "/tsvgz").collect())
    assert plain == gz
    assert '"a\tb"\t\t1.50' in plain and '"say ""x"""\t\t-2.00' in plain and " pad \tc\t0.00" in plain
    X.export_json(df, root + "/jl")
    back = spark.read.schema(df.schema).json(root + "/jl").collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)
    X.export_json_arrays(df.repartition(2), root + "/ja")
    objs = []
    path = root.replace("file:", "") + "/ja"
    for name in os.listdir(path):
        if name.startswith("part-"):
            text = open(os.path.join(path, name)).read()
            if text.strip():
                objs += json.loads(text)
    assert len(objs) == 3 and all("t" in o for o in objs)


def test_parquet_export_is_snappy(spark):
    import pyarrow.parquet as pq
    root = new_work_dir(spark, "snappy")
    df = spark.createDataFrame([(i, str(i)) for i in range(100)], "i long, s string")
    assert X.export_parquet(df, root + "/pq") == 100
    path = root.replace("file:", "") + "/pq"
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    meta = pq.ParquetFile(os.path.join(path, files[0])).metadata
    assert meta.row_group(0).column(0).compression == "SNAPPY"
    assert X.export_parquet(df, root + "/zstd", codec="zstd", compression_level=3) == 100
