"""Connected components of a graph that is too large for one machine.

Each round hangs every node under the smallest node it knows, first through its neighbours and then
among them, until every component is a star around its smallest node.  This takes a number of rounds
that grows with the logarithm of the number of nodes, also for long chains.  The links are written after every
round, which keeps plans short and lets a lost executor's work be redone from there.  Two nodes that are linked
only to each other are a component already and take no part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.operators.lookups import join_spread
from civicstar.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges``, which has the columns ``a`` and ``b``.

    A component is named by its smallest node.  Nodes may be of any type that can be compared.  Repeated
    edges and loops are allowed; edges with a NULL end are left out.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    pairs = edges.where("a is not null and b is not null")
    links = pairs.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links.distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    (links.select(F.explode(F.array("high", "low")).alias("node")).groupBy("node").count().where("count > 1")
     .select("node").write.parquet(f"{folder}/busy"))
    busy = spark.read.parquet(f"{folder}/busy")
    high, low = busy.withColumnRenamed("node", "high"), busy.withColumnRenamed("node", "low")
    rest = links.join(high, "high", "left_anti").select("high", "low")
    couples = rest.join(low, "low", "left_anti").select("high", "low")
    links = (links.join(high, "high", "left_semi").select("high", "low")
             .unionAll(rest.join(low, "low", "left_semi").select("high", "low")))
    before, step = None, 0
    while True:
        links.distinct().write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        lowest = links.groupBy("high").agg(F.min("low").alias("root"))
        near = (join_spread(links, lowest.withColumnRenamed("high", "low"), "low")
                .select("high", F.coalesce("root", "low").alias("low")))
        near.write.parquet(f"{folder}/{step}-near")
        near = spark.read.parquet(f"{folder}/{step}-near")
        lowest = near.groupBy("high").agg(F.min("low").alias("root"))
        links = (join_spread(near, lowest, "high").where("low != root").select(F.col("low").alias("high"), "root")
                 .unionAll(lowest).withColumnRenamed("root", "low"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = links.select("high", "low").unionAll(couples).select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
