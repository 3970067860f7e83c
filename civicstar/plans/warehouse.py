"""Where the model's tables live: a root folder and three catalog layers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civicstar.session import join_path, new_work_dir
from civicstar.sinks.tables import ensure_database, full_refresh

LAYERS = ("raw", "dimensional", "analytics")


@dataclass
class Warehouse:
    """A root folder holding one sub-folder per table, and a catalog database per layer."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        root = root or new_work_dir(spark, "warehouse")
        wh = cls(spark, root)
        for layer in LAYERS:
            ensure_database(spark, layer, join_path(root, layer))
        return wh

    def table_root(self, layer: str, table: str) -> str:
        return join_path(self.root, layer, table)

    def new_version(self, layer: str, table: str) -> str:
        """A new folder for the rows of a table."""
        return join_path(self.table_root(layer, table), f"v-{uuid.uuid4().hex[:12]}")

    def publish(self, df: DataFrame, layer: str, table: str, *, comment: str | None = None,
                column_comments: dict[str, str] | None = None,
                partition_by: tuple[str, ...] = (),
                cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Full refresh of ``layer.table`` and the table read back from the catalog."""
        name = f"{layer}.{table}"
        full_refresh(df, name, self.table_root(layer, table), partition_by=partition_by,
                     cluster_by=cluster_by, table_comment=comment,
                     column_comments=column_comments)
        return self.spark.table(name)

    def export_path(self, name: str) -> str:
        """A new folder for one export run: ``exports/<name>/<version>``, so a rerun
        (also after a stop) writes beside the earlier export, never over it."""
        return join_path(self.root, "exports", name, f"v-{uuid.uuid4().hex[:12]}")
