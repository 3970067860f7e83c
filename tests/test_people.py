"""People found in the feeds against a plain search that joins rows one by one.  All people are made up."""

import random
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest

from civicstar.operators import components, lookups
from civicstar.operators.components import connected_components
from civicstar.plans import people_jobs


def groups(rows, keys):
    """Lists of row numbers that ``keys(row)`` connect."""
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    seen = {}
    for i, row in enumerate(rows):
        for key in keys(row):
            parent[top(i)] = top(seen.setdefault(key, i))
    found = defaultdict(list)
    for i in range(len(rows)):
        found[top(i)].append(i)
    return list(found.values())


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(300)]
    rng.shuffle(chain)
    edges = chain + [(1000, i) for i in range(1001, 1400)] + [(i, 5000) for i in range(2000, 2300)]
    edges += [(7, 7), (9000, 9000), (None, 3), (4, None), chain[0]]
    edges += [(rng.randrange(10_000, 11_000), rng.randrange(10_000, 11_000)) for _ in range(600)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    real = [e for e in edges if None not in e]
    expected = {}
    for group in groups(real, lambda e: e):
        nodes = {node for i in group for node in real[i]}
        expected |= dict.fromkeys(nodes, min(nodes))
    assert found == expected


def test_nodes_linked_only_to_each_other_take_no_part_in_rounds(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(components, "new_work_dir", lambda *_: str(tmp_path / "links"))
    edges = [(1, 2), (2, 1), (3, 4), (5, 6), (6, 7), (8, 8)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5), (7, 5), (8, 8)]
    assert spark.read.parquet(str(tmp_path / "links" / "0")).count() == 2


def test_hot_keys_are_joined_like_others(spark):
    rows = spark.createDataFrame([(i % 3 or None, i) for i in range(100)], "k long, v long")
    side = spark.createDataFrame([(1, "one"), (5, "five")], "k long, name string")
    for how in ("left", "inner"):
        plain = sorted(map(str, rows.join(side, "k", how).collect()))
        assert sorted(map(str, lookups.join_spread(rows, side, "k", how, hot_rows=10).collect())) == plain


def plain_text(value):
    return re.sub(" +", " ", (value or "").upper()).strip(" ") or None


def plain_donors(rows):
    """``rows``: (place, name, employer, city, zip, committee, cycle, amount)."""
    rows = [(place, plain_text(name), plain_text(employer), plain_text(city), (zip_code or "")[:5], *rest)
            for place, name, employer, city, zip_code, *rest in rows if plain_text(name)]

    def keys(row):
        _, name, employer, city, zip5, *_ = row
        return ([("zip", name, zip5)] if zip5 else []) + ([("job", name, employer, city)] if employer and city else [])

    return sorted((*min(rows[i][0] for i in group), len(group), sum(rows[i][7] for i in group),
                   len({rows[i][5] for i in group} - {None}), len({rows[i][6] for i in group}))
                  for group in groups(rows, keys))


COLUMNS = ("name", "employer", "city", "zip_code", "cmte_id", "source_file_year")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_donors_match_a_plain_search(spark, tables, folder):
    feed = people_jobs.receipts_feed(spark, tables(folder), *COLUMNS, "transaction_amt").withColumn(
        "amount", people_jobs.parse_amount("transaction_amt")).collect()
    rows = [(tuple(r[c] for c in people_jobs.PLACE), *(r[c] for c in COLUMNS), r["amount"]) for r in feed]
    assert len({row[0] for row in rows}) == len(rows)
    assert sorted(map(tuple, people_jobs.match_donors(spark, tables(folder)).collect())) == plain_donors(rows)


def test_one_name_with_most_receipts(spark, monkeypatch):
    monkeypatch.setattr(lookups.join_spread, "__defaults__", ("left", 50))
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        name = "DOE, JO" if i % 3 else f"DOE, {i % 7}"
        pick = [None, "", *map(str, range(400))]
        rows.append((("t", "f", i), name, f"firm {rng.choice(pick)}" if i % 5 else None, rng.choice((None, "Town")),
                     rng.choice(pick), f"C{i % 4}", "2024", Decimal(i)))
    flat = spark.createDataFrame([(*r[0], *r[1:7], str(r[7])) for r in rows],
                                 "source_table string, source_file_name string, source_file_row_number long, "
                                 "name string, employer string, city string, zip_code string, cmte_id string, "
                                 "source_file_year string, transaction_amt string")
    assert sorted(map(tuple, people_jobs.donors(flat).collect())) == plain_donors(rows)


def name_key(name):
    text = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c)).upper()
    last, comma, rest = text.partition(",")
    parts = ["".join(filter(str.isalpha, part)) for part in (last, rest.lstrip(" ").split(" ")[0])]
    return tuple(parts) if comma and all(parts) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_match_a_plain_search(spark, tables, folder):
    rows = []
    for table in ("candidate", "returning_candidate"):
        rows += [r for r in spark.read.parquet(f"{tables(folder)}/{table}.parquet").collect() if r["cand_id"]]

    def keys(row):
        state, name = (row["cand_st"] or "").strip(" ").upper(), name_key(row["cand_name"])
        return [row["cand_id"]] + ([(name, state)] if state and name else [])

    expected = set()
    for group in groups(rows, keys):
        ids = {rows[i]["cand_id"] for i in group}
        cycles = [rows[i]["source_file_year"] for i in group]
        offices = tuple(sorted({rows[i]["cand_office"] for i in group} - {None}))
        expected |= {(i, min(ids), len(ids), offices, min(cycles), max(cycles)) for i in ids}
    found = people_jobs.match_candidates(spark, tables(folder)).collect()
    assert {(*r[:3], tuple(r["offices"]), *r[4:]) for r in found} == expected and len(found) == len(expected)
