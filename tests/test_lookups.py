"""Role lookups, star and outrigger joins, and the shape of the fact plan."""

from pyspark.sql import functions as F

from civicstar.operators.lookups import (bounded_broadcast, lookup_roles, outrigger_join,
                                         star_join)
from civicstar.plans import model as M
from civicstar.plans.model_jobs import Star


def test_roles_star_and_outrigger(spark):
    states = spark.createDataFrame([(1, "-"), (2, "CA"), (3, "NY")], "id long, code string")
    df = spark.createDataFrame([("CA", "NY"), ("xx", None)], "office string, mail string")
    out = lookup_roles(df, states, {"office_id": "office", "mail_id": "mail"}).collect()
    assert sorted((r["office_id"], r["mail_id"]) for r in out) == [(1, 1), (2, 3)]
    fact = spark.createDataFrame([(1, 10), (2, 20)], "c long, amt long")
    cm = spark.createDataFrame([(1, 7), (2, None)], "cid long, cand long")
    cand = spark.createDataFrame([(7, "H1")], "kid long, name string")
    joined = star_join(fact, [(F.broadcast(cm), F.col("c") == F.col("cid"), "inner")])
    chained = outrigger_join(joined, [(cand, F.col("cand") == F.col("kid"))])
    assert sorted((r["c"], r["name"]) for r in chained.collect()) == [(1, "H1"), (2, None)]


def test_bounded_broadcast_respects_bound(spark):
    small = spark.range(10)
    plan = spark.range(100).join(bounded_broadcast(small, max_rows=10), "id")
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()
    hinted = bounded_broadcast(small, max_rows=5)
    assert "broadcast" not in hinted._jdf.queryExecution().logical().toString().lower()


def test_fact_plan_shape(spark, sf001):
    star = Star(spark, sf001)
    fact = star.fact_individual_contribution
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "MapInPandas" not in plan and "ArrowEvalPython" not in plan
    view = star.contribution_view()._jdf.queryExecution().executedPlan().toString()
    assert view.count("BroadcastHashJoin") >= 6 and "SortMergeJoin" not in view


def test_unknown_members_and_candidate_from_fact(spark, sf001):
    cl = spark.read.parquet(f"{sf001}/code_list.parquet")
    added = M.with_unknown_members(cl)
    pgi = [r["code"] for r in added.where("list_name = 'primary_general_indicator'").collect()]
    assert "-" in pgi
    assert added.where("code = '-'").groupBy("list_name").count().where("count > 1").count() == 0
    star = Star(spark, sf001)
    by_fact = M.contribution_view(star.fact_committee_contribution, star.dim_committee,
                                  star.dim_candidate, star.codes, star.committee_rows,
                                  star.candidate_rows, candidate_from="fact")
    assert by_fact.columns == list(M.CONTRIBUTION_VIEW_COLUMNS)
    assert by_fact.count() == star.fact_committee_contribution.count()
    linked = star.fact_committee_contribution.join(
        star.dim_candidate.select(F.col("id").alias("candidate_id"),
                                  F.col("cand_id").alias("expect")), "candidate_id")
    got = {r["sub_id"]: r["candidate_registry_id"] for r in by_fact.collect()}
    for r in linked.select("sub_id", "expect").collect():
        assert got[r["sub_id"]] == r["expect"]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from civicstar.plans import analysis_jobs
    pl = analysis_jobs.pivot_long(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(entity_tp, [IND])" in pl or "EqualTo(entity_tp,IND)" in pl
    scan = [line for line in pl.splitlines() if "FileScan parquet" in line][0]
    assert "memo_text" not in scan and "transaction_amt" in scan
