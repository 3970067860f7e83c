"""Star schema behaviour on hand-built rows: versioned lookups, defaults, ids."""

from civicstar.plans import model as M
from civicstar.tables import CANDIDATE, COMMITTEE, COMMITTEE_CONTRIBUTION


def _codes(spark):
    rows = [("state", "-", "Unknown", None), ("state", "CA", "California", None),
            ("party", "-", "Unspecified", None), ("party", "DEM", "Democratic", None),
            ("primary_general_indicator", "P", "Primary", None),
            ("primary_general_indicator", "G", "General", None)]
    cl = spark.createDataFrame(rows, "list_name string, code string, name string, explanation string")
    return M.CodeDims.from_frame(M.code_dimensions(cl))


def _raw(spark, feed, rows):
    cols = list(feed.columns)
    full = []
    for i, r in enumerate(rows):
        values = {c: None for c in cols}
        values.update(r)
        full.append(tuple(values[c] for c in cols) + (None, f"{feed.prefix}_{i}.txt", i + 1,
                                                      r.get("source_file_year")))
    return spark.createDataFrame(full, feed.raw_schema())


def test_code_ids_rank_by_code(spark):
    codes = _codes(spark)
    pgi = {r["code"]: r["id"] for r in codes.get("primary_general_indicator").collect()}
    assert pgi == {"G": 1, "P": 2}
    assert {r["code"]: r["id"] for r in codes.get("state").collect()} == {"-": 1, "CA": 2}


def test_versioned_lookup_fixture(spark):
    codes = _codes(spark)
    cand = M.dim_candidate(_raw(spark, CANDIDATE, []), codes)
    cmte_raw = _raw(spark, COMMITTEE, [
        {"cmte_id": "C1", "source_file_year": "2020"}, {"cmte_id": "C1", "source_file_year": "2022"},
        {"cmte_id": "C2", "source_file_year": None}])
    cmte = M.dim_committee(cmte_raw, cand, codes)
    ids = {(r["cmte_id"], r["source_file_year"]): r["id"] for r in cmte.collect()}
    assert ids == {("N/A", ""): 1, ("C1", "2020"): 2, ("C1", "2022"): 3, ("C2", ""): 4}
    fact_raw = _raw(spark, COMMITTEE_CONTRIBUTION, [
        {"cmte_id": "C1", "source_file_year": "2020", "sub_id": "1"},
        {"cmte_id": "C1", "source_file_year": "2022", "sub_id": "2"},
        {"cmte_id": "C1", "source_file_year": "2024", "sub_id": "3"},
        {"cmte_id": "C2", "source_file_year": None, "sub_id": "4"},
        {"cmte_id": None, "source_file_year": "2020", "sub_id": "5"}])
    fact = M.contribution_fact(M.contribution_rows(fact_raw, cmte, codes, cand))
    got = {r["sub_id"]: r["committee_id"] for r in fact.collect()}
    assert got == {"1": 2, "2": 3, "3": 1, "4": 4, "5": 1}


def test_fact_defaults_and_ids(spark):
    codes = _codes(spark)
    cand = M.dim_candidate(_raw(spark, CANDIDATE, [{"cand_id": "H1", "source_file_year": "2020",
                                                    "cand_pty_affiliation": "DEM"}]), codes)
    cmte = M.dim_committee(_raw(spark, COMMITTEE, []), cand, codes)
    fact_raw = _raw(spark, COMMITTEE_CONTRIBUTION, [
        {"sub_id": None, "state": "CA", "transaction_amt": "abc", "transaction_dt": "02292020",
         "cand_id": "H1", "source_file_year": "2020", "transaction_pgi": "P2024"},
        {"sub_id": "9", "state": "ca", "transaction_amt": "1.005", "source_file_year": "2020"}])
    rows = sorted(M.contribution_fact(M.contribution_rows(fact_raw, cmte, codes, cand)).collect(),
                  key=lambda r: r["id"])
    assert [r["id"] for r in rows] == [1, 2]
    assert rows[0]["sub_id"] == "9" and rows[0]["state_id"] == 1
    assert str(rows[0]["transaction_amount"]) == "1.01"
    assert rows[1]["sub_id"] == "" and rows[1]["state_id"] == 2 and rows[1]["candidate_id"] == 2
    assert rows[1]["primary_general_indicator_id"] == 1
    assert str(rows[1]["transaction_amount"]) == "0.00"
    assert rows[1]["contributor_name"] == ""
    assert {r["party_id"] for r in cand.collect()} == {1, 2}


def test_refresh_twice_gives_same_tables(spark, sf001):
    from civicstar.plans.model_jobs import refresh_model
    from civicstar.plans.warehouse import Warehouse
    wh = Warehouse.create(spark)
    first = {r["model"]: r["rows"] for r in refresh_model(spark, sf001, wh).collect()}
    fact1 = sorted(map(tuple, spark.table("dimensional.fact_committee_contribution").collect()),
                   key=str)
    second = {r["model"]: r["rows"] for r in refresh_model(spark, sf001, wh).collect()}
    fact2 = sorted(map(tuple, spark.table("dimensional.fact_committee_contribution").collect()),
                   key=str)
    assert first == second and fact1 == fact2
    assert first["dim_candidate"] == spark.read.parquet(f"{sf001}/candidate.parquet").count() + 1
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED dimensional.dim_candidate").collect()
               if r["col_name"] == "Comment"]
    assert comment and "Candidates" in comment[0]["data_type"]


def test_published_star_reads_the_catalog(spark, sf001):
    from civicstar.plans import model as M
    from civicstar.plans.model_jobs import PublishedStar, Star, refresh_model
    from civicstar.plans.warehouse import Warehouse
    refresh_model(spark, sf001, Warehouse.create(spark))
    published = PublishedStar(spark, sf001)
    built = Star(spark, sf001)
    a = published.contribution_summary()
    b = built.contribution_summary()
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    plan = published.contribution_view()._jdf.queryExecution().optimizedPlan().toString()
    assert "dimensional" in plan or "Relation" in plan
    assert set(published.codes.by_list) == set(built.codes.by_list)
