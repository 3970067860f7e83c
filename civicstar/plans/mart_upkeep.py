"""Keep the stored receipts mart up to date as new receipts arrive, cycle by cycle.

Receipts and totals only add up, so a batch of new receipts is summarised alone and added to the stored
rows of its cycle.  Other cycles are neither read nor written.  The stored rows of a cycle name the batches
they include, and both change in one step.  A batch that was stopped anywhere, or runs twice, is therefore
counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.plans import model as M
from civicstar.plans.model_jobs import Star
from civicstar.plans.warehouse import Warehouse
from civicstar.sinks.tables import partition_batches, replace_partition
from civicstar.tables import read_table

CYCLE = "source_file_year"
KEYS = ["committee_registry_id", "committee_name", "committee_party", "contributor_state_code"]
COLUMNS = [CYCLE, *KEYS, "receipts", "total"]


class ReceiptsMart:
    """The table ``analytics.individual_receipts``: receipts and totals by cycle, committee, party and state."""

    layer, name = "analytics", "individual_receipts"

    def __init__(self, star: Star, warehouse: Warehouse):
        self.star, self.warehouse = star, warehouse
        self.table = f"{self.layer}.{self.name}"

    def build(self) -> None:
        """Build the mart from all raw individual receipts."""
        self.warehouse.publish(self.star.individual_receipts_summary(), self.layer, self.name,
                               comment="Individual receipts by cycle, committee, party and state",
                               partition_by=(CYCLE,))

    def add(self, receipts: DataFrame, cycle: str, batch: str) -> bool:
        """Add new raw receipts of one cycle; False if the mart has this batch already.

        Rows of ``receipts`` from other cycles are left out.
        """
        spark, partition = self.warehouse.spark, {CYCLE: cycle}
        done = partition_batches(spark, self.table, partition)
        if batch in done:
            return False
        rows = M.contribution_rows(receipts.where(F.col(CYCLE) == cycle), self.star.dim_committee, self.star.codes,
                                   committee_rows=self.star.committee_rows)
        new = M.individual_receipts_summary(rows, self.star.dim_committee, self.star.codes, self.star.committee_rows)
        both = self.rows().where(F.col(CYCLE) == cycle).unionByName(new).groupBy(*KEYS).agg(
            F.sum("receipts").alias("receipts"), F.sum("total").cast("decimal(20,2)").alias("total"))
        replace_partition(both, self.table, self.warehouse.table_root(self.layer, self.name), partition,
                          batches=[*done, batch])
        return True

    def rows(self) -> DataFrame:
        return self.warehouse.spark.table(self.table).select(*COLUMNS)


def update_receipts_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart, then add the receipts of amended reports to it, one batch per cycle, oldest first."""
    mart = ReceiptsMart(Star(spark, tables_dir), Warehouse.create(spark))
    mart.build()
    new = read_table(spark, tables_dir, "refiled_contribution")
    for row in new.select(CYCLE).distinct().orderBy(CYCLE).collect():
        mart.add(new, row[CYCLE], f"amended reports {row[CYCLE]}")
    return mart.rows()
