"""Jobs without reference SQL, checked by their laws against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from civicstar.plans import analysis_jobs, model_jobs, profile_jobs
from civicstar.tables import read_table


def test_pivot_flip_transposes_pivot_wide(spark, sf001):
    wide = {r["state"]: r.asDict() for r in analysis_jobs.pivot_wide(spark, sf001).collect()}
    flip = analysis_jobs.pivot_flip(spark, sf001)
    cols = flip.columns[1:]
    assert cols[0] == "␀" and cols[1:] == sorted(cols[1:])
    for row in flip.collect():
        cycle = row[0]
        for i, col in enumerate(cols):
            state = None if col == "␀" else col
            assert row[i + 1] == wide[state][cycle]


def test_preview_rows(spark, sf001):
    prev = profile_jobs.preview_rows(spark, sf001)
    rows = prev.collect()
    assert [r["row_number"] for r in rows] == list(range(1, 101))
    src = read_table(spark, sf001, "individual_contribution")
    assert prev.drop("row_number").exceptAll(src).count() == 0


def test_summarize_profile_bounds(spark, sf001):
    src = read_table(spark, sf001, "individual_contribution")
    prof = {r["column_name"]: r for r in profile_jobs.summarize_profile(spark, sf001).collect()}
    exact = src.agg(*[F.count_distinct(c).alias(c) for c in src.columns]).first()
    n = src.count()
    for c in src.columns:
        assert abs(prof[c]["approx_unique"] - exact[c]) <= 0.05 * max(exact[c], 1)
        assert prof[c]["count"] == n
    rn = np.sort(np.array([r[0] for r in src.select("source_file_row_number").collect()]))
    p = prof["source_file_row_number"]
    assert abs(p["avg"] - rn.mean()) < 1e-9 and abs(p["std"] - rn.std(ddof=1)) < 1e-9
    for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        rank = np.searchsorted(rn, p[key], side="left")
        assert abs(rank - q * n) <= 0.01 * n + 1


def test_data_tests_brute_force(spark, sf001):
    report = {(r["model"], r["test"], r["columns"]): r["failures"]
              for r in model_jobs.run_data_tests(spark, sf001).collect()}
    star = model_jobs.Star(spark, sf001)
    cand = star.dim_candidate.collect()
    pairs = [(r["cand_id"], r["source_file_year"]) for r in cand]
    dup_pairs = {p for p, k in Counter(pairs).items() if k > 1}
    assert report[("dim_candidate", "unique_combination", "cand_id,source_file_year")] == \
        len(dup_pairs)
    raw = read_table(spark, sf001, "candidate").count()
    assert report[("dim_candidate", "rowcount_match_with_default", "candidate")] == \
        (0 if len(cand) == raw + 1 else 1)
    ids = [r["id"] for r in star.fact_individual_contribution.select("id").collect()]
    assert report[("fact_individual_contribution", "unique", "id")] == \
        len({i for i, k in Counter(ids).items() if k > 1})
    assert report[("fact_individual_contribution", "relationships", "committee_id")] == 0
    assert report[("dim_state", "unique", "code")] == 0
    assert len(report) == 117


def test_mart_total_equals_fact_total(spark, sf001):
    star = model_jobs.Star(spark, sf001)
    mart = star.contribution_summary().agg(F.sum("total")).first()[0]
    fact = star.fact_committee_contribution.agg(F.sum("transaction_amount")).first()[0]
    assert mart == fact
    summary = star.individual_receipts_summary().agg(F.sum("receipts"), F.sum("total")).first()
    ind = star.fact_individual_contribution.agg(F.count(F.lit(1)),
                                                F.sum("transaction_amount")).first()
    assert tuple(summary) == tuple(ind)


def test_subtotals_equal_direct_aggregates(spark, sf001):
    sub = analysis_jobs.pivot_subtotals(spark, sf001).collect()
    r = analysis_jobs.receipts(spark, sf001)
    by_year = {x[0]: (x[1], x[2]) for x in r.groupBy("source_file_year").agg(
        F.count(F.lit(1)), F.sum("amount")).collect()}
    for row in sub:
        if row["totals_mask"] == 1:
            assert (row["row_count"], row["amount_sum"]) == by_year[row["source_file_year"]]
    grand = [x for x in sub if x["totals_mask"] == 3]
    assert len(grand) == 1 and grand[0]["row_count"] == r.count()
    cross = analysis_jobs.pivot_cross_totals(spark, sf001).collect()
    corner = [x for x in cross if x["row_mask"] == 1 and x["column_mask"] == 1]
    assert corner[0]["row_count"] == r.count()


def test_hot_keys_are_pre_aggregated(spark, sf001):
    plan = model_jobs.Star(spark, sf001).individual_receipts_summary() \
        ._jdf.queryExecution().executedPlan().toString()
    # The fact is combined map-side by (cycle, committee, state) before any shuffle.
    assert re.search(r"HashAggregate\(keys=\[[^\]]*committee_id[^\]]*\], "
                     r"functions=\[partial_count", plan)


def test_summaries_read_only_their_columns(spark, sf001):
    star = model_jobs.Star(spark, sf001)
    for summary in (star.individual_receipts_summary(), star.contribution_summary()):
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"\b(employer|memo_text|__sub_id|sub_id)#", plan)
