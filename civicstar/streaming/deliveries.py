"""Keep a raw table equal to the latest delivery of each cycle, whatever order deliveries arrive in.

The provider delivers whole cycles again and again: ``deliveries/<date>/<prefix>NN_<part>.txt``.  A stream
watches for new files and only passes their names on; the files are then read like any others, so large
ones stay splittable.  Three things make a stop at any point harmless:

* Lines are first stored aside, in a new folder for each attempt.
* A register then lists the stored files with their counts.  What isn't registered doesn't exist, and of a
  file that is registered twice only the last copy counts.
* A cycle's partition is last pointed at a new folder with all its rows.  A batch that is repeated
  registers its files anew and points again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicstar.operators.clean import parse_amount
from civicstar.operators.lookups import bounded_broadcast
from civicstar.session import join_path
from civicstar.sinks.tables import ensure_database, publish_partitions, replace_partition
from civicstar.sources.dialects import relative_lines
from civicstar.sources.feeds import parse_lines
from civicstar.tables import Feed

CYCLE = "source_file_year"
DELIVERY = [CYCLE, "delivery_date"]
_REGISTER = (f"load string, source_file_name string, {CYCLE} string, delivery_date date, rows long, "
             "malformed_lines long, empty_lines long, batch long")


class DeliveryStore:
    """Deliveries of one feed under ``landing``, stored under ``root`` and published as ``table``."""

    def __init__(self, spark: SparkSession, landing: str, feed: Feed, root: str, table: str | None = None):
        self.spark, self.landing, self.feed, self.root = spark, landing, feed, root
        self.table = table or f"raw.{feed.table}_deliveries"
        self.schema = feed.text_schema().add("source_file_name", "string").add("source_file_row_number", "long")

    def follow(self, progress: str, max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
        """Take in files as they arrive; ``progress`` is the folder in which the stream keeps its place."""
        files = (self.spark.readStream.format("binaryFile")
                 .schema("path string, modificationTime timestamp, length long, content binary")
                 .option("pathGlobFilter", f"{self.feed.prefix}[0-9][0-9]_*.txt").option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .load(join_path(self.landing, "deliveries")).select("path"))
        writer = files.writeStream.option("checkpointLocation", progress).foreachBatch(
            lambda batch, number: self.take_in([row["path"] for row in batch.collect()], number))
        if available_now:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime="1 minute").start()

    def take_in(self, paths: list[str], batch: int) -> None:
        """Store and register files, then publish the cycles whose latest usable delivery they belong to."""
        if not paths:
            return
        load = self._store(paths)
        self._register(load, batch)
        current = self.files().where("status = 'current'")
        if self._has_table():
            current = current.where(F.col("load") == load)
        else:
            self._create_table()
        for row in current.select(CYCLE).distinct().collect():
            self._publish(row[CYCLE])

    def _store(self, paths: list[str]) -> str:
        load = uuid.uuid4().hex
        names = ["deliveries/" + path.rsplit("/deliveries/", 1)[1] for path in paths]
        name = F.col("file_name")
        (parse_lines(relative_lines(self.spark, self.landing, names), self.feed.columns).select(
            *self.feed.columns, name.alias("source_file_name"), F.col("line_no").alias("source_file_row_number"),
            F.concat(F.lit("20"), F.regexp_extract(name, rf"/{self.feed.prefix}(\d\d)_[^/]*$", 1)).alias(CYCLE),
            F.regexp_extract(name, "([^/]+)/[^/]+$", 1).alias("delivery_date"), F.col("__status").alias("outcome"))
         .write.partitionBy(*DELIVERY, "outcome").parquet(join_path(self.root, "lines", f"load={load}")))
        return load

    def _lines(self) -> DataFrame:
        schema = T.StructType(list(self.schema.fields)).add("load", "string").add(CYCLE, "string") \
            .add("delivery_date", "date").add("outcome", "string")
        return self.spark.read.schema(schema).parquet(join_path(self.root, "lines"))

    def _register(self, load: str, batch: int) -> None:
        """Count the lines of each stored file and add them to the register, as one small file."""
        outcome = F.col("outcome")
        (self._lines().where(F.col("load") == load).groupBy("load", "source_file_name", *DELIVERY).agg(
            F.count_if(outcome == "ok").alias("rows"),
            F.count_if(outcome.isin("quote", "width")).alias("malformed_lines"),
            F.count_if(outcome == "empty").alias("empty_lines")).withColumn("batch", F.lit(batch).cast("long"))
         .coalesce(1).write.mode("append").parquet(join_path(self.root, "register")))

    def files(self) -> DataFrame:
        """Each file with its counts, and whether its delivery is current, superseded or unusable.

        A delivery without any well-formed line is unusable; it is set aside and replaces nothing.
        """
        register = self.spark.read.schema(_REGISTER).parquet(join_path(self.root, "register"))
        copy = F.struct(*[c for c in register.columns if c != "source_file_name"])
        copies = register.groupBy("source_file_name").agg(
            F.max_by(copy, F.struct("batch", "load")).alias("copy")).select("source_file_name", "copy.*")
        usable = F.sum("rows").over(Window.partitionBy(*DELIVERY)) > 0
        newest = F.max(F.when(F.col("usable"), F.col("delivery_date"))).over(Window.partitionBy(CYCLE))
        return copies.withColumn("usable", usable).withColumn("status", F.when(~F.col("usable"), "unusable").when(
            F.col("delivery_date") == newest, "current").otherwise("superseded")).drop("usable")

    def rows(self, files: DataFrame) -> DataFrame:
        """The well-formed lines of registered files."""
        chosen = bounded_broadcast(files.select("load", "source_file_name"))
        return self._lines().where("outcome = 'ok'").join(chosen, ["load", "source_file_name"], "left_semi") \
            .select(*self.schema.names, *DELIVERY)

    def _has_table(self) -> bool:
        """Whether the catalog has the table, and with this store's rows."""
        if not self.spark.catalog.tableExists(self.table):
            return False
        about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").where("col_name = 'Location'").first()
        return about is not None and join_path(self.root, "table") in about["data_type"]

    def _create_table(self) -> None:
        ensure_database(self.spark, self.table.split(".")[0])
        fields = T.StructType(list(self.schema.fields)).add("delivery_date", "date").add(CYCLE, "string")
        publish_partitions(self.spark, self.table, fields, join_path(self.root, "table"), CYCLE, {})

    def _publish(self, cycle: str) -> None:
        files = self.files().where((F.col("status") == "current") & (F.col(CYCLE) == cycle))
        rows = self.rows(files).where(F.col(CYCLE) == cycle).drop(CYCLE)
        replace_partition(rows, self.table, join_path(self.root, "table"), {CYCLE: cycle})

    def current(self) -> DataFrame:
        """The published table: every cycle as its latest usable delivery has it."""
        return self.spark.table(self.table).select(*self.schema.names, *DELIVERY)

    def changes(self) -> DataFrame:
        """What each usable delivery added, removed or changed against the one before it, by ``sub_id``.

        Each receipt is taken as new to its own delivery and as old to the next one, so that one grouping
        brings both versions together.
        """
        files = self.files().where("status != 'unusable'")
        order = Window.partitionBy(CYCLE).orderBy("delivery_date")
        deliveries = files.select(*DELIVERY).distinct().withColumn("next_date", F.lead("delivery_date").over(order))
        compared = [c for c in self.feed.columns if c != "sub_id"]
        receipts = (self.rows(files).where("sub_id is not null").groupBy(*DELIVERY, "sub_id").agg(
            F.max_by(F.struct(*compared), F.struct("source_file_name", "source_file_row_number")).alias("receipt"))
            .join(bounded_broadcast(deliveries), DELIVERY))
        sides = F.array(F.struct(F.col("delivery_date").alias("date"), F.lit(True).alias("is_new")),
                        F.struct(F.col("next_date").alias("date"), F.lit(False).alias("is_new")))
        both = (receipts.select(CYCLE, "sub_id", "receipt", F.inline(sides)).where("date is not null")
                .groupBy(CYCLE, F.col("date").alias("delivery_date"), "sub_id")
                .agg(F.max(F.when(F.col("is_new"), F.col("receipt"))).alias("new"),
                     F.max(F.when(~F.col("is_new"), F.col("receipt"))).alias("old")))
        differ = F.filter(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c))
                                    for c in compared]), lambda c: c.isNotNull())
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                  .when(F.size(differ) > 0, "changed"))
        return both.select(
            *DELIVERY, "sub_id", change.alias("change"),
            F.when(change == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            *[F.when(F.col(side).isNotNull(), parse_amount(f"{side}.transaction_amt")).alias(f"{side}_amount")
              for side in ("old", "new")]).where("change is not null")
