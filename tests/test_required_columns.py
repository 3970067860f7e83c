"""Tests on text, amount and cycle columns, against counts over the model's own tables."""

from collections import Counter

import pytest

from civicstar.plans import model_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failures_are_those_of_the_built_tables(spark, tables, folder):
    found = {tuple(r)[:3]: r["failures"] for r in model_jobs.check_required_columns(spark, tables(folder)).collect()}
    star = model_jobs.Star(spark, tables(folder))
    expected = {}
    for model in ("dim_candidate", "dim_committee", "fact_committee_contribution", "fact_individual_contribution"):
        table = getattr(star, model).toArrow()
        columns = model_jobs.REQUIRED_TEXT.get(model) or [
            f.name for f in table.schema if str(f.type).endswith("string") or f.name == "transaction_amount"]
        expected |= {(model, "not_null", c): table[c].null_count for c in columns}
    names = {}
    for row in star.raw("code_list").collect():
        if row["list_name"] not in model_jobs.LOOSE_LISTS:
            names.setdefault(f"dim_{row['list_name']}", []).append(row)
    for model, rows in names.items():
        expected |= {(model, "not_null", c): sum(r[c] is None for r in rows) for c in ("code", "name")}
        expected[model, "not_null", "updated_at"] = 0
        expected[model, "unique", "name"] = sum(
            n > 1 for name, n in Counter(r["name"] for r in rows).items() if name is not None)
    assert found == expected
    assert len([k for k in found if k[0].startswith("fact_")]) > 20
