"""Delete passages of whole lines that an earlier document, or the same one, already has.

A passage is the shortest run of lines from some line on that holds 50 words.  Where short lines
follow a long one, the shortest run up to each of them is a passage too, so that passages cover
all of what two texts share.  The least line hash of a passage is its fingerprint: two texts that
share 50 words of whole lines are sure to share one.  Fingerprints found at one place only are left out early.  Around the others the
passages that contain them are compared, and all but the first of equal ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.mixing import WORD
from civicstar.session import new_work_dir

PASSAGE_WORDS = 50


def find_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages with their fingerprint, its line, two hashes of the content, and the last line.

    A document is known by doc_id and ``text_hash``.  Blank lines are passed over.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select("doc_id", "text_hash", "line", F.xxhash64("content").alias("hash"),
                     F.regexp_count("content", F.lit(WORD)).cast("long").alias("words"))
             .where("words > 0"))
    document = Window.partitionBy("doc_id", "text_hash")
    before = document.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    opening = document.orderBy("start").rangeBetween(Window.currentRow, words - 1)
    closing = document.orderBy("stop").rangeBetween(1 - words, Window.currentRow)

    def passage(frame):
        return F.struct(F.min("line").over(frame).alias("line"), F.max("line").over(frame).alias("last"),
                        F.min(F.struct("hash", (-F.col("line")).alias("line"))).over(frame).alias("least"),
                        F.collect_list("hash").over(frame).alias("hashes"),
                        F.sum("words").over(frame).alias("held"))

    def digest(of):
        return F.struct(of["line"], of["last"], of["least"]["hash"].alias("fingerprint"),
                        (-of["least"]["line"]).alias("at"), F.xxhash64(of["hashes"]).alias("content"),
                        F.xxhash64(of["hashes"], F.lit(1)).alias("content_too"))

    return (lines.repartition("doc_id", "text_hash")
            .dropDuplicates(["doc_id", "text_hash", "line"])
            .withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .withColumn("stop", F.col("start") + F.col("words"))
            .withColumns({"opening": passage(opening), "closing": passage(closing)})
            .select("doc_id", "text_hash", F.explode(F.array(
                F.when(F.col("opening.held") >= words, digest(F.col("opening"))),
                F.when(F.col("closing.held") - F.col("words") >= words, digest(F.col("closing")))))
                .alias("passage"))
            .where("passage is not null").select("doc_id", "text_hash", "passage.*"))


def repeated_passages(passages: DataFrame) -> DataFrame:
    """Passages whose content begins before, in the order of doc_id, text hash and line.

    A passage that overlaps the first one with its content isn't a repetition.
    """
    places = passages.select("fingerprint", "doc_id", "text_hash", "at").distinct()
    shared = places.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    near = passages.join(shared, "fingerprint", "left_semi")
    place = F.struct("doc_id", "text_hash", "line", "last")
    first = (near.groupBy("content", "content_too")
             .agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    apart = (~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
             | (F.col("text_hash") != F.col("first.text_hash"))
             | (F.col("line") > F.col("first.last")))
    return near.join(first, ["content", "content_too"]).where(apart)


def drop_repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """doc_id, the text without repeated passages, and the number of lines deleted.

    Each deleted line stays at an earlier place.  Rows with equal doc_id and text are one
    document and lose the same lines.  Null texts stay null; texts of under 50 words stay whole.
    """
    folder = new_work_dir(docs.sparkSession, "passages")
    find_passages(docs, words).write.parquet(f"{folder}/passages")
    passages = docs.sparkSession.read.parquet(f"{folder}/passages")
    gone = (repeated_passages(passages)
            .select("doc_id", "text_hash", F.explode(F.sequence("line", "last")).alias("line"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("gone"))
            .select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"), "gone"))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.split("text", "\n").alias("lines"))
    joined = whole.join(gone, whole.doc_id.eqNullSafe(gone.own_id)
                        & (whole.text_hash == gone.own_hash), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    return joined.select("doc_id", text.alias("text"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("deleted_lines"))
