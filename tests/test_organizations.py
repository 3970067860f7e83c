"""Organizations behind receipts, and the industries their employees work in."""

import pytest

from civicstar.plans import organization_jobs, receipt_jobs
from tests.support import compare, oracle_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_giving_matches_reference_sql(spark, tables, folder):
    found = organization_jobs.organization_giving(spark, tables(folder))
    problems = compare(found, oracle_sql("organization_giving"), tables(folder))
    assert not problems, "\n".join(problems)


def test_organization_keys(spark):
    names = {"Acme, Inc.": "ACME", "ACME CO INC": "ACME CO", "inc": "INC", " N/A ": None, "Self-Employed": None,
             "": None, None: None, "Information requested per best efforts": None, "Café 21 & Söhne": "CAFÉ 21 SÖHNE",
             "--": None, "RETIRED LLC": None, "Incorporated": "INCORPORATED"}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    found = rows.select("name", organization_jobs.organization_key("name")).collect()
    assert {r[0]: r[1] for r in found} == names


def test_industries_by_employer_occupation_and_colleagues(spark):
    # Donors made up for the test.
    rows = [("A", "Mercy Hospital", "ATTORNEY"), ("B", "ACME INC", "Attorney"), ("C", None, "RETIRED"),
            ("D", "Lawson", "OWNER"), ("E", None, None), ("F", "City of Rome", "MANAGER"), ("M", "retired", None)]
    rows += [(f"G{i}", "Bytes LLC", "SOFTWARE ENGINEER") for i in range(5)] + [("H", "BYTES", "Manager")] * 2
    rows += [(f"I{i}", "Mixed", job) for i, job in enumerate(["NURSE", "FARMER"] * 4)] + [("J", "Mixed", "CEO")]
    # One person's many receipts don't decide what their colleagues do.
    rows += [("K", "Tiny", "PASTOR")] * 9 + [("L", "Tiny", "CEO")]
    table = spark.createDataFrame([(*r, "2024", 1) for r in rows], "name string, employer string, occupation string, "
                                  "source_file_year string, amount int")
    found = {r["industry"]: tuple(r)[2:] for r in organization_jobs.industries(table).collect()}
    assert found == {
        "health": (5, 5, 1, 4, 0), "law": (1, 1, 0, 1, 0), "not working": (2, 2, 0, 0, 0), "unknown": (4, 4, 0, 0, 0),
        "government": (1, 1, 1, 0, 0), "technology": (7, 7, 0, 5, 2), "agriculture": (4, 4, 0, 4, 0),
        "religion": (9, 9, 0, 9, 0)}


def test_every_kept_receipt_has_one_industry(spark, sf001):
    kept = receipt_jobs.amendment_chains(spark, sf001).where("kept").selectExpr("count(*)", "sum(amount)").first()
    found = organization_jobs.donor_industries(spark, sf001).selectExpr("sum(receipts)", "sum(total)").first()
    assert tuple(found) == tuple(kept)
