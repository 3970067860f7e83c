"""The receipts mart after batches that stop, repeat or bring nothing new."""

import pytest
from pyspark.sql import functions as F

from civicstar.plans import mart_upkeep
from civicstar.plans.mart_upkeep import ReceiptsMart, update_receipts_mart
from civicstar.plans.model_jobs import Star
from civicstar.plans.warehouse import Warehouse
from civicstar.sinks.tables import partition_batches
from tests.support import oracle_sql


def test_stopped_and_repeated_batches_count_once(spark, tables, monkeypatch):
    mart = ReceiptsMart(Star(spark, tables("sf0.001")), Warehouse.create(spark))
    mart.build()
    before = {row["source_file_year"]: row["n"] for row in
              mart.rows().groupBy("source_file_year").agg(F.sum("receipts").alias("n")).collect()}
    new = spark.read.parquet(f"{tables('sf0.001')}/refiled_contribution.parquet")
    count = new.where("source_file_year = '2024'").count()

    def write_and_stop(*args, **options):
        args[0].count()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(mart_upkeep, "replace_partition", write_and_stop)
        with pytest.raises(KeyboardInterrupt):
            mart.add(new, "2024", "first")
    assert mart.add(new, "2024", "first") and mart.add(new, "2024", "second")
    assert not mart.add(new, "2024", "first") and not mart.add(new, "2024", "second")
    after = {row["source_file_year"]: row["n"] for row in
             mart.rows().groupBy("source_file_year").agg(F.sum("receipts").alias("n")).collect()}
    assert after == before | {"2024": before["2024"] + 2 * count}
    assert partition_batches(spark, mart.table, {"source_file_year": "2024"}) == ["first", "second"]
    assert mart.add(new.withColumn("source_file_year", F.lit("1998")), "1998", "a cycle that the mart lacks")
    assert mart.rows().where("source_file_year = '1998'").agg(F.sum("receipts")).first()[0] == new.count()
