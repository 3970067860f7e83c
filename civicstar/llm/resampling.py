"""Draw the documents that read most like a target text, with ranks over the whole corpus.

A document's weight is the mean gain of its word runs: how much more often the target has a run's
bucket than the corpus has.  Keyed noise is added to each weight, so that the highest scores are a
draw without replacement in proportion to the weights.

Ranks come from a parallel sort by regular sampling.  Each task sorts its rows into a run.  Rows at
regular places of all runs give the splitters, which cut every run into segments.  A segment's parts
go to one task and are merged there, and the numbers of rows in the segments before it give the rank
of its first row.  Segments behind the last drawn row are never moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.checksums import crc32_spans
from civicstar.llm.sums import corpus_sums
from civicstar.llm.words import find_words, sums_by_text, text_blocks
from civicstar.session import new_work_dir

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Sampled rows for each segment; more make the segments more even.
SAMPLES = 16
_IN_RUN = (1 << 33) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.ones(256, bool)
_INSIDE[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False


def _features(texts, longest: int):
    """Buckets of all runs of up to ``longest`` words, and the text of each; also the words' counts."""
    data = _LOWER[texts.data]
    words = find_words(data, texts.bounds, _INSIDE[data])
    own = words.text
    crc = crc32_spans(data, words.start, words.end)
    buckets, owners, run = [crc % BUCKETS], [own], crc
    space = np.array([32], np.uint8)
    for size in range(2, longest + 1):
        n = max(len(own) - size + 1, 0)
        run = crc32_spans(space, np.zeros(n, np.int64), np.ones(n, np.int64), run[:n])
        run = crc32_spans(data, words.start[size - 1:], words.end[size - 1:], run)
        whole = own[:n] == own[size - 1:]
        buckets.append(run[whole] % BUCKETS)
        owners.append(own[:n][whole])
    return np.concatenate(buckets), np.concatenate(owners), words.counts


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many word runs of all texts are in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for block in text_blocks(batches):
            total += np.bincount(_features(block, longest)[0], minlength=BUCKETS)
        return total

    return corpus_sums(texts.select("text"), count, BUCKETS, "int64")


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's gain in thousandths: the log of its share in the target over that in the corpus."""
    share = ((target + 1.0) * (corpus.sum() + float(BUCKETS))
             / ((corpus + 1.0) * (target.sum() + float(BUCKETS))))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each row; a text without a word weighs 0."""
    def score(batches):
        for block in text_blocks(batches):
            buckets, owner, words = _features(block, longest)
            n = len(block.bounds) - 1
            features = np.bincount(owner, minlength=n)
            order = np.argsort(owner, kind="stable")
            first = np.concatenate(([0], np.cumsum(features)))
            total = sums_by_text(gains[buckets[order]], first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.rows["doc_id"], "n_words": words, "n_features": features,
                "weight": total // np.maximum(features, 1)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long")


def add_noise(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """``score``: the weight plus noise with a Gumbel distribution, fixed by the seed and doc_id."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def rank_highest(scored: DataFrame, may_be_drawn, percent: int = DRAWN_PERCENT) -> DataFrame:
    """All rows with ``rank`` 1, 2, 3... for the highest scores of the rows that may be drawn, else null.

    ``percent`` of those rows are ranked, rounded down.  Ties go to the smaller doc_id, null last; rows
    equal in both take their ranks in any, but a fixed, order.
    """
    spark = scored.sparkSession
    folder = new_work_dir(spark, "sorted-runs")
    key = F.when(may_be_drawn, -F.col("score"))
    (scored.withColumn("key", key).withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
     .sortWithinPartitions(F.col("key").asc_nulls_last(), "id")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(folder))
    runs = spark.read.parquet(folder)
    able = runs.where("key is not null")
    n = able.count()
    drawn = n * percent // 100
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = max(n // (SAMPLES * segments), 1)
    # Each run starts at another place, or runs alike would all give the same few quantiles.
    place = F.col("place").bitwiseAND(F.lit(_IN_RUN)) + F.pmod(F.xxhash64(F.shiftright("place", 33)), F.lit(step))
    samples = able.where(place % step == 0).select("key", "id", "place").toPandas().to_numpy(np.int64)
    samples = samples[np.lexsort(samples.T[::-1])]
    splitters = samples[np.arange(1, segments) * len(samples) // segments] if len(samples) else samples

    def cut(batches):
        for batch in batches:
            rows = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in ("key", "id", "place")])
            order = np.lexsort(np.concatenate((splitters.T, rows), axis=1)[::-1])
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order < len(splitters))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[len(splitters):])],
                                             [*batch.schema.names, "segment"])

    def with_segment(rows: DataFrame) -> DataFrame:
        fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        return rows.mapInArrow(cut, f"{fields}, segment long")

    sizes = np.zeros(segments, np.int64)
    for row in with_segment(able.select("key", "id", "place")).groupBy("segment").count().collect():
        sizes[row["segment"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    last = int(np.searchsorted(before, drawn)) - 1
    offsets = spark.createDataFrame([(i, int(before[i])) for i in range(last + 1)], "segment long, before long")
    merged = Window.partitionBy("segment").orderBy("key", "id", "place")
    rows = with_segment(able)
    ranked = (rows.where(F.col("segment") <= last).withColumn("row", F.row_number().over(merged))
              .join(F.broadcast(offsets), "segment").withColumn("rank", F.col("before") + F.col("row")))
    no_rank = F.lit(None).cast("long").alias("rank")
    return (ranked.select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionAll(rows.where(F.col("segment") > last).select(*scored.columns, no_rank))
            .unionAll(runs.where("key is null").select(*scored.columns, no_rank)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = MIN_WORDS,
             longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of each row of ``docs``; drawn rows have a rank.

    ``percent`` of the rows with at least ``least_words`` words are drawn.  A null or empty text has no
    words and weighs 0.  Repeated rows are scored alike and may all be drawn.  An empty target or corpus
    works too; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    return rank_highest(add_noise(weigh(docs, gains, longest), seed), F.col("n_words") >= least_words, percent)
