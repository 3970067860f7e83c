"""Money traced back to individuals, against plain iteration over all links."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from civicstar.plans import tracing_jobs
from civicstar.operators.clean import parse_amount
from civicstar.tables import read_table

GIVEN, MOVED = "source_file_year string, cmte_id string, total int", \
    "source_file_year string, giver string, cmte_id string, total int"


def by_iteration(given, moved, steps):
    """Income and traced share per cycle and committee, one step of every path at a time."""
    income = defaultdict(lambda: [0, 0])
    for year, cmte, total in given:
        income[year, cmte][0] += max(total, 0)
    for year, _, cmte, total in moved:
        income[year, cmte][1] += max(total, 0)
    income = {k: v for k, v in income.items() if sum(v)}
    share = dict.fromkeys(income, 0.0)
    for _ in range(steps):
        following = {k: float(v[0]) for k, v in income.items()}
        for year, giver, cmte, total in moved:
            if total > 0:
                following[year, cmte] += float(total) * share.get((year, giver), 0)
        share = {k: v / float(sum(income[k])) for k, v in following.items()}
    return {k: (*income[k], pytest.approx(share[k], abs=1e-9)) for k in income}


def found_rows(table):
    rows = table.collect()
    found = {(r["source_file_year"], r["cmte_id"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) and all(0 <= r["traced_share"] <= 1 for r in rows)
    return found


def test_chains_loops_and_committees_without_income(spark):
    rng = random.Random(4)
    given = [("2022", f"R{i}", rng.randrange(-20, 90)) for i in range(12)] + [("2022", "A0", 100), ("2022", "L0", 1)]
    pairs = {(f"R{rng.randrange(25)}", f"R{rng.randrange(25)}") for _ in range(70)}
    moved = [("2022", a, b, rng.randrange(-20, 200)) for a, b in sorted(pairs) if a != b]
    moved += [("2022", f"A{i}", f"A{i + 1}", 50) for i in range(21)]                       # a long chain
    moved += [("2022", "C0", "C1", 10), ("2022", "C1", "C0", 10), ("2022", "C1", "A3", 5)]   # only pay each other
    moved += [("2022", "L0", "L1", 500), ("2022", "L1", "L0", 500), ("2022", "N", "L1", 1)]  # N has no income
    moved += [("2024", "A0", "A1", 50)]                                                      # another cycle
    found = found_rows(tracing_jobs.trace_money(spark.createDataFrame(given, GIVEN), spark.createDataFrame(moved, MOVED)))
    assert found == by_iteration(given, moved, 20_000)
    assert found["2022", "C0"][2] == found["2024", "A1"][2] == 0 and ("2022", "N") not in found


def test_without_transfers_all_money_is_traced(spark):
    given = spark.createDataFrame([("2022", "A", 5), ("2022", "B", 0)], GIVEN)
    found = tracing_jobs.trace_money(given, spark.createDataFrame([], MOVED)).collect()
    assert [tuple(r) for r in found] == [("2022", "A", Decimal(5), Decimal(0), 1.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_tables(spark, tables, folder):
    given, moved = defaultdict(Decimal), defaultdict(Decimal)
    for r in read_table(spark, tables(folder), "individual_contribution").withColumn(
            "amount", parse_amount("transaction_amt")).collect():
        if r["cmte_id"] is not None:
            given[r["source_file_year"], r["cmte_id"]] += r["amount"]
    for r in read_table(spark, tables(folder), "committee_contribution").withColumn(
            "amount", parse_amount("transaction_amt")).collect():
        if r["transaction_tp"] in ("24G", "24K", "24Z") and None not in (r["cmte_id"], r["other_id"]) \
                and r["cmte_id"] != r["other_id"]:
            moved[r["source_file_year"], r["cmte_id"], r["other_id"]] += r["amount"]
    expected = by_iteration([(*k, v) for k, v in given.items()], [(*k, v) for k, v in moved.items()], 300)
    assert found_rows(tracing_jobs.trace_individual_money(spark, tables(folder))) == expected
