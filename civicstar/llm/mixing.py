"""Mix sources to target weights by hash thresholds, without sorting documents.

A document's place in its source is a hash.  Each source's sizes are summed by hash bucket; the
bucket in which the budget runs out is split into finer buckets, and so on down to one hash.
Documents below that threshold are taken once more than those above it, so a larger budget
always takes a superset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstar.session import new_work_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
_LEVELS, _BITS = 5, 12


def word_count(text: Column) -> Column:
    """Words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: Column) -> Column:
    """A document's place among those of its source: 60 bits of a hash of its id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - _LEVELS * _BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: float = MAX_REPEATS) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above ``most`` times its own.

    Sources take the weights in turn, in code point order with null last.  What a source can't
    hold goes to the others by weight: they all get the same ``level`` a unit of weight.
    Expects and returns one row a source.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room")
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    shares = F.array(*[F.lit(float(w)) for w in weights])
    held = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    return (sizes.withColumn("weight", F.get(shares, turn))
            .withColumn("room", most * F.col("source_size") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - held)
                        / F.sum("weight").over(after))
            .withColumn("level", F.first(F.when(F.col("room") > F.col("level"), F.col("level")),
                                         ignorenulls=True).over(everything))
            .select("source", "source_size",
                    F.least(most * F.col("source_size"),
                            F.coalesce(F.col("level") * F.col("weight"),
                                       most * F.col("source_size"))).alias("target")))


def mixing_plan(sized: DataFrame, folder: str, weights: Sequence[float] = WEIGHTS,
                most: float = MAX_REPEATS) -> DataFrame:
    """For each source: its size, target, whole ``rounds`` and the ``threshold`` of the last one.

    ``sized`` has columns source, size and place.  Each level sums the sizes in the buckets of
    one more part of the hash, for those documents only whose earlier parts are at the threshold.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    plan = (source_targets(totals, weights, most).withColumn("rounds", rounds)
            .withColumn("budget", F.greatest(
                F.col("target") - F.col("rounds") * F.col("source_size"), F.lit(0.0)))
            .withColumn("prefix", F.lit(0).cast("long")))
    so_far = (Window.partitionBy("source").orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for level in range(1, _LEVELS + 1):
        plan.write.parquet(f"{folder}/plan-{level}")
        plan = spark.read.parquet(f"{folder}/plan-{level}")
        shift = (_LEVELS - level) * _BITS
        edge = plan.select(F.col("source").alias("own"), "budget", "prefix")
        found = (sized.join(edge, sized.source.eqNullSafe(edge.own)
                            & (F.shiftright("place", shift + _BITS) == edge.prefix))
                 .groupBy("source", F.shiftright("place", shift).alias("bucket"))
                 .agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
                 .withColumn("upto", F.sum("size").over(so_far))
                 .where("upto >= budget").groupBy("source")
                 .agg(F.min(F.struct("bucket", "upto", "size")).alias("at"))
                 .select(F.col("source").alias("own"), "at"))
        plan = (plan.join(found, plan.source.eqNullSafe(found.own), "left")
                .withColumn("prefix", F.coalesce("at.bucket", F.shiftleft("prefix", _BITS)))
                .withColumn("budget", F.col("budget") - F.coalesce(
                    F.col("at.upto") - F.col("at.size"), F.lit(0)))
                .withColumn("last", F.coalesce("at.size", F.lit(0))).drop("own", "at"))
    nearer = F.col("last") - F.col("budget") <= F.col("budget")
    (plan.select("source", "source_size", "target", "rounds",
                 F.when(nearer & (F.col("budget") > 0), F.col("prefix"))
                 .otherwise(F.col("prefix") - 1).alias("threshold"))
     .write.parquet(f"{folder}/plan"))
    return spark.read.parquet(f"{folder}/plan")


def mix_documents(docs: DataFrame, size: Column | None = None,
                  weights: Sequence[float] = WEIGHTS, most: float = MAX_REPEATS) -> DataFrame:
    """doc_id, size, source_size, target and ``copies`` to take, for every row of ``docs``.

    ``size`` defaults to the number of words.  Documents with the same id share a hash and are
    taken or left together, so a source made of one id alone can miss its target by that much.
    Null texts have size 0; a null source is a source.
    """
    folder = new_work_dir(docs.sparkSession, "mixing")
    size = word_count(F.col("text")) if size is None else size
    (docs.select("doc_id", "source", size.cast("long").alias("size"),
                 place(F.col("doc_id")).alias("place")).write.parquet(f"{folder}/sized"))
    sized = docs.sparkSession.read.parquet(f"{folder}/sized")
    plan = mixing_plan(sized, folder, weights, most).withColumnRenamed("source", "own")
    copies = (F.col("rounds") + (F.col("place") <= F.col("threshold")).cast("int")).cast("int")
    return (sized.join(plan, sized.source.eqNullSafe(plan.own))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))


def take_mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                 most: float = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all of their columns."""
    folder = new_work_dir(docs.sparkSession, "mixing")
    (docs.select("source", word_count(F.col("text")).alias("size"),
                 place(F.col("doc_id")).alias("place")).write.parquet(f"{folder}/sized"))
    plan = mixing_plan(docs.sparkSession.read.parquet(f"{folder}/sized"), folder, weights, most)
    plan = plan.select(F.struct("source", "rounds", "threshold").alias("__plan"))
    extra = (place(docs.doc_id) <= plan["__plan.threshold"]).cast("int")
    turns = F.array_repeat(F.lit(True), (plan["__plan.rounds"] + extra).cast("int"))
    return (docs.join(plan, docs.source.eqNullSafe(plan["__plan.source"]))
            .select(*[docs[f"`{c}`"] for c in docs.columns], F.explode(turns).alias("__turn"))
            .drop("__turn"))
