"""How much of a committee's money comes from individuals, through any number of committees in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators.clean import parse_amount
from civicstar.plans.receipt_jobs import CYCLE
from civicstar.session import new_work_dir
from civicstar.tables import read_table

#: Transaction types by which money moves from one committee to another.
TRANSFERS = ("24G", "24K", "24Z")
#: Shares are settled once a pass changes none by more than this part of it.
SETTLED = 1e-12
#: Paths that carry less than this part of a committee's income are dropped.
LEAST_PART = 1e-15


def traced_shares(known: DataFrame, links: DataFrame) -> DataFrame:
    """The least solution of ``share = known share + sum(part * share of the giver)`` per cycle.

    ``known`` has ``cmte_id`` and ``share``; ``links`` has ``cmte_id``, ``giver`` and ``part``, the part of the
    committee's income.  Each pass follows paths twice as long as the one before, so long chains, and loops
    that hardly any money leaves, take few passes.  Only committees that both get and give are in the passes,
    as paths between all committees of a loop are held.
    """
    spark, folder = known.sparkSession, new_work_dir(known.sparkSession, "traced-shares")
    key = [CYCLE, "cmte_id"]
    givers = links.select(CYCLE, F.col("giver").alias("cmte_id")).distinct()
    getters = links.select(CYCLE, F.col("cmte_id").alias("giver")).distinct()
    between = links.join(givers, key, "left_semi")
    from_start = _passed_on(between.join(getters, [CYCLE, "giver"], "left_anti"), known)
    _add(known, from_start).select(*key, "share").write.parquet(f"{folder}/shares-0")
    between.join(getters, [CYCLE, "giver"], "left_semi").write.parquet(f"{folder}/paths-0")
    done, turn = False, 0
    while not done:
        shares, paths = (spark.read.parquet(f"{folder}/{name}-{turn}") for name in ("shares", "paths"))
        turn += 1
        _add(shares, _passed_on(paths, shares)).write.parquet(f"{folder}/shares-{turn}")
        changed = spark.read.parquet(f"{folder}/shares-{turn}").agg(
            F.max(F.when(F.col("share") > 0, F.col("more") / F.col("share")))).first()[0]
        done = (changed or 0) <= SETTLED
        if not done:
            onward = paths.select(CYCLE, F.col("cmte_id").alias("giver"), F.col("giver").alias("first"),
                                  F.col("part").alias("earlier"))
            (paths.join(onward, [CYCLE, "giver"]).groupBy(CYCLE, "cmte_id", F.col("first").alias("giver"))
             .agg(F.sum(F.col("part") * F.col("earlier")).alias("part")).where(F.col("part") > LEAST_PART)
             .write.parquet(f"{folder}/paths-{turn}"))
    settled = spark.read.parquet(f"{folder}/shares-{turn}").select(*key, "share")
    # Committees that only get are last in every path, so their shares follow from the others'.
    ends = known.join(givers, key, "left_anti")
    return (settled.join(givers, key, "left_semi")
            .unionByName(_add(ends, _passed_on(links.join(givers, key, "left_anti"), settled)).drop("more")))


def _passed_on(links: DataFrame, shares: DataFrame) -> DataFrame:
    """What each committee's givers add to its share."""
    return (links.join(shares.select(CYCLE, F.col("cmte_id").alias("giver"), "share"), [CYCLE, "giver"])
            .groupBy(CYCLE, "cmte_id").agg(F.sum(F.col("part") * F.col("share")).alias("more")))


def _add(shares: DataFrame, more: DataFrame) -> DataFrame:
    more = shares.select(CYCLE, "cmte_id", "share").join(more, [CYCLE, "cmte_id"], "left").withColumn("more", F.coalesce("more", F.lit(0.0)))
    return more.select(CYCLE, "cmte_id", (F.col("share") + F.col("more")).alias("share"), "more")


def trace_money(individual: DataFrame, transfers: DataFrame) -> DataFrame:
    """Income of each committee and cycle, and the share of it that individuals gave in the end.

    ``individual`` has ``cmte_id`` and ``total``; ``transfers`` has ``giver``, ``cmte_id`` and ``total``, with one
    row per pair and cycle.  Sums below 0 count as 0.  Committees that only pay each other have share 0.
    """
    folder = new_work_dir(individual.sparkSession, "traced-income")
    key, spark = [CYCLE, "cmte_id"], individual.sparkSession
    transfers.where("total > 0").write.parquet(f"{folder}/transfers")
    transfers = spark.read.parquet(f"{folder}/transfers")
    both = individual.where("total > 0").select(*key, F.col("total").alias("given"), F.lit(None).alias("moved")) \
        .unionByName(transfers.select(*key, F.lit(None).alias("given"), F.col("total").alias("moved")))
    (both.groupBy(*key).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(name) for c, name in (
        ("given", "individual_total"), ("moved", "transfer_total"))]).write.parquet(f"{folder}/income"))
    income = spark.read.parquet(f"{folder}/income")
    every = F.col("individual_total").cast("double") + F.col("transfer_total").cast("double")
    known = income.select(*key, (F.col("individual_total").cast("double") / every).alias("share"))
    links = transfers.join(income, key).select(*key, "giver", (F.col("total").cast("double") / every).alias("part"))
    return income.join(traced_shares(known, links), key).select(
        *key, "individual_total", "transfer_total", F.least("share", F.lit(1.0)).alias("traced_share"))


def trace_individual_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each committee's income in a cycle can be traced back to individuals."""
    receipts, spent = (read_table(spark, tables_dir, name) for name in ("individual_contribution",
                                                                        "committee_contribution"))
    total = F.sum(parse_amount("transaction_amt")).alias("total")
    moved = spent.where(F.col("transaction_tp").isin(*TRANSFERS) & (F.col("cmte_id") != F.col("other_id")))
    return trace_money(
        receipts.where("cmte_id is not null").groupBy(CYCLE, "cmte_id").agg(total),
        moved.groupBy(CYCLE, F.col("cmte_id").alias("giver"), F.col("other_id").alias("cmte_id")).agg(total))
