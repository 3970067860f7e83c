"""Near-duplicate documents by consistent weighted sampling.

Texts are sets of five-word shingles, weighted by their count and by how rare they are in the
corpus.  Improved consistent weighted sampling draws the same shingle from two texts with the
probability of their weighted Jaccard similarity.  Each text gets 128 draws in 25 bands of 5;
texts that share a band are compared exactly, and links of 0.8 or more form the groups.

Equal texts are collapsed first.  Every two texts that share a band are compared, once: copies of
one text may resemble it but not each other, so no comparison can stand for another.  A large band
is cut into chunks, and each two chunks are a tile, which one task compares by matrix products.
Tiles give counts and spanning links, not pairs, so rows don't grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.sums import corpus_sums
from civicstar.llm.words import Texts, find_words, hash_spans, mix, shingles, text_blocks
from civicstar.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TABLES, BINS = 4, 32
BANDS, BAND_ROWS = 25, 5
RARITY_BUCKETS = 1 << 18
#: Shingles in a smaller share of the documents than this weigh alike.  Without it the edits of a
#: text with very many near copies would outweigh all that the copies have in common.
COMMON_SHARE = 0.2
#: Up to so many texts to compare, their keys (of 16 bytes) go to all tasks and only those texts are
#: shuffled.
MOST_BROADCAST_KEYS = 2_000_000
#: Texts in a chunk of a band, and their weight, on average.
CHUNK_TEXTS, CHUNK_WEIGHT = 512, 1 << 20
_SPREAD = np.random.default_rng(7).permutation(TABLES * BINS)[:BANDS * BAND_ROWS]


def counted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, the text they are from, and how often it has them.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = find_words(texts.data, texts.bounds)
    hashes = hash_spans(texts.data, words.start, words.end)
    runs, at = shingles(hashes, words.first, SHINGLE_WORDS)
    owner = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = [mix(hashes[words.first[i]:words.first[i + 1]]
                 * np.arange(3, 3 + 2 * words.counts[i], 2, np.uint64)).sum() for i in short]
    runs = np.concatenate((runs, np.array(whole, np.uint64)))
    owner = np.concatenate((owner, short))
    _, at, counts = np.unique(mix(runs ^ mix(owner.astype(np.uint64) + np.uint64(1))),
                              return_index=True, return_counts=True)
    order = np.argsort(at)
    return runs[at[order]], owner[at[order]], counts[order]


def _bucket(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(46)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies by hash bucket, counted over all documents."""
    def count(batches):
        found = np.zeros(RARITY_BUCKETS + 1, np.int64)
        for block in text_blocks(batches):
            found[:-1] += np.bincount(_bucket(counted_shingles(block)[0]),
                                      minlength=RARITY_BUCKETS)
            found[-1] += len(block.bounds) - 1
        return found

    found = corpus_sums(docs.select("text"), count, RARITY_BUCKETS + 1, "int64")
    share = np.clip(found[:-1] / max(found[-1], 1), COMMON_SHARE, 1)
    return (1 - np.log(share)).astype(np.float32)


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    part = (bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)
    return (part.astype(np.float32) + np.float32(0.5)) / np.float32(1 << 21)


def draw_samples(runs: np.ndarray, owner: np.ndarray, weights: np.ndarray,
                 texts: int) -> np.ndarray:
    """Consistent weighted samples: one of each text's shingles for every table and bin.

    A table deals the shingles out to its bins by hash and draws in each bin, so a shingle costs
    one draw a table.  An empty bin takes the sample of the next one that isn't.
    """
    samples = np.zeros((texts, TABLES, BINS), np.uint64)
    log_weights = np.log(weights)
    for table in range(TABLES):
        bits = mix(runs + np.uint64(0xA5A5A5A5 * (2 * table + 1)))
        more = mix(bits + np.uint64(0x5851F42D4C957F2D))
        rate = -np.log(_uniform(bits, 0) * _uniform(bits, 21))
        level = -np.log(_uniform(more, 0) * _uniform(more, 21))
        shift = _uniform(more, 43)
        step = np.floor(log_weights / rate + shift)
        rank = np.log(level) - rate * (step - shift) - rate
        place = owner * BINS + (bits >> np.uint64(59)).astype(np.int64)
        least = np.full(texts * BINS, np.inf, np.float32)
        np.minimum.at(least, place, rank)
        won = np.flatnonzero(rank == least[place])
        drawn = np.zeros(texts * BINS, np.uint64)
        drawn[place[won]] = mix(runs[won] + step[won].astype(np.int64).astype(np.uint64)) | 1
        samples[:, table] = _fill(drawn.reshape(texts, BINS))
    return samples.reshape(texts, -1)


def _fill(drawn: np.ndarray) -> np.ndarray:
    twice = np.concatenate((drawn, drawn), axis=1)
    at = np.where(twice > 0, np.arange(2 * BINS), 2 * BINS - 1)
    nearest = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    return np.take_along_axis(twice, nearest, axis=1)


def sign(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Columns text_key, weight and bands for each row that has a word."""
    factors = np.arange(3, 3 + 2 * BAND_ROWS, 2, np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def signed(batches):
        for block in text_blocks(batches):
            runs, owner, counts = counted_shingles(block)
            weights = rarity[_bucket(runs)] * counts.astype(np.float32)
            n = len(block.bounds) - 1
            rows = draw_samples(runs, owner, weights, n)[:, _SPREAD].reshape(n, BANDS, BAND_ROWS)
            bands = mix((rows * factors).sum(axis=2, dtype=np.uint64)
                        + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            full = np.flatnonzero(np.bincount(owner, minlength=n))
            yield pa.RecordBatch.from_arrays(
                [block.rows["text_key"].take(pa.array(full)),
                 pa.array(np.bincount(owner, weights, n)[full]),
                 pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS,
                                          bands[full].ravel())],
                ["text_key", "weight", "bands"])

    return docs.select("text_key", "text").mapInArrow(
        signed, "text_key binary, weight double, bands array<long>")


def shared_weights(texts: Texts, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each two texts have in common, the sum of the lesser shingle weights, and each total."""
    n = len(texts.bounds) - 1
    runs, owner, counts = counted_shingles(texts)
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    runs, owner = np.repeat(runs, counts), np.repeat(owner, counts)
    weights = rarity[_bucket(runs)].astype(float)
    total = np.bincount(owner, weights, n)
    _, column, found = np.unique(mix(runs + turn.astype(np.uint64)), return_inverse=True,
                                 return_counts=True)
    use = np.flatnonzero(found[column] > 1)
    use = use[np.argsort(column[use], kind="stable")]
    column = (np.cumsum(found > 1) - 1)[column[use]]
    both = np.zeros((n, n))
    for at in range(0, int(column[-1]) + 1 if len(use) else 0, 4096):
        low, high = np.searchsorted(column, (at, at + 4096))
        part, place = use[low:high], column[low:high] - at
        has, weighted = np.zeros((2, n, place[-1] + 1))
        has[owner[part], place] = 1
        weighted[owner[part], place] = weights[part]
        both += weighted @ has.T
    return both, total


def link_tile(tile: pa.RecordBatch, rarity: np.ndarray, least: float) -> pa.RecordBatch:
    """Texts of a tile with the number of similar ones and the first text of those they lead to.

    A pair counts in the first band that it shares, and in a tile of two chunks if it has one text
    of each.
    """
    (texts,) = text_blocks([tile], most=1 << 62)
    both, total = shared_weights(texts, rarity)
    near = both / np.maximum(total[:, None] + total - both, 1e-9) >= least
    np.fill_diagonal(near, False)
    if tile["low"][0] != tile["high"][0]:
        chunk = tile["chunk"].to_numpy()
        near &= chunk[:, None] != chunk
    bands = tile["bands"].flatten().to_numpy().reshape(-1, BANDS)
    for band in bands.T[:tile["place"][0].as_py()]:
        near &= band[:, None] != band
    first, before = np.arange(len(near)), None
    while not np.array_equal(first, before):
        before = first
        first = np.minimum(first, np.where(near, first, len(first)).min(axis=1))
    links = near.sum(axis=1)
    linked = pa.array(np.flatnonzero(links))
    keys = tile["text_key"]
    return pa.RecordBatch.from_arrays(
        [keys.take(linked), keys.take(pa.array(first)).take(linked), pa.array(links).take(linked)],
        ["node", "root", "links"])


def whole_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by band, low and high into one batch for each tile."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([rest, batch]) if rest else batch
        tile = np.stack([rows[c].to_numpy() for c in ("band", "low", "high")])
        cuts = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1
        low = 0
        for high in cuts.tolist():
            yield rows.slice(low, high - low)
            low = high
        rest = rows.slice(low)
    if rest:
        yield rest


def crowded_bands(signed: DataFrame) -> DataFrame:
    """Rows of text_key, band, its place and its number of chunks, for bands of several texts.

    Of bands with the same texts only the first is kept.
    """
    banded = signed.select("text_key", "weight", F.posexplode("bands").alias("place", "band"))
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK_TEXTS, F.sum("weight") / CHUNK_WEIGHT))
    bands = (banded.groupBy("band")
             .agg(F.count("*").alias("texts"), F.first("place").alias("place"),
                  chunks.cast("int").alias("chunks"),
                  *(F.bit_xor(F.xxhash64("text_key", F.lit(i))).alias(f"members{i}")
                    for i in range(2)))
             .where("texts > 1").groupBy("texts", "members0", "members1")
             .agg(F.min(F.struct("place", "band", "chunks")).alias("first")).select("first.*"))
    return banded.select("text_key", "band").join(bands, "band")


def connect(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of links a-b, as rows of node and its least member, root.

    Each round points the greater neighbours of a node, then the lesser ones, to the least; the
    links end as stars after a number of rounds that grows with the logarithm of the longest path.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    state = None
    for turn in range(100):
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        stars = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")))
        stars = stars.union(edges.join(least, "node").where("low < node")
                            .select(F.col("node"), F.col("low").alias("root"))).distinct()
        least = stars.groupBy("node").agg(F.min("root").alias("low"))
        edges = (stars.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"),
                                                    F.col("low").alias("root")))).alias("e"))
                 .select("e.*").where("node > root").distinct())
        edges.write.parquet(f"{folder}/links-{turn}")
        edges = spark.read.parquet(f"{folder}/links-{turn}")
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def find_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows of doc_id, text_key, group and links for every row of ``docs``.

    ``group`` is the least text_key of the row's group and ``links`` the number of other texts
    that its text was found similar to.  Null texts and texts without words are equal only to
    one another's bytes.  Rows with equal texts always share a group.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    keyed = _keyed(docs.select("doc_id", "text"))
    rarity = shingle_weights(docs)
    sign(keyed, rarity).write.parquet(f"{folder}/signed")
    signed = (spark.read.parquet(f"{folder}/signed").groupBy("text_key")
              .agg(F.first("weight").alias("weight"), F.first("bands").alias("bands")))
    crowded_bands(signed).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    needed = members.select("text_key").distinct()
    if needed.count() <= MOST_BROADCAST_KEYS:
        needed = F.broadcast(needed)
    texts = (keyed.select("text_key", "text").join(needed, "text_key", "left_semi")
             .groupBy("text_key").agg(F.first("text").alias("text"))
             .join(signed.select("text_key", "bands").join(needed, "text_key", "left_semi"),
                   "text_key"))
    tiles = (members.withColumn("chunk", F.pmod(F.xxhash64("text_key"), "chunks").cast("int"))
             .join(texts, "text_key")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("band", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high"), "chunk", "place", "text_key",
                     "bands", "text")
             .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high"))

    def compare(batches):
        for tile in whole_tiles(batches):
            yield link_tile(tile, rarity, similarity)

    (tiles.mapInArrow(compare, "node binary, root binary, links long")
     .write.parquet(f"{folder}/similar"))
    similar = spark.read.parquet(f"{folder}/similar")

    roots = connect(similar.where("node != root").select(F.col("node").alias("a"),
                                                         F.col("root").alias("b")), folder)
    found = (similar.groupBy("node").agg(F.sum("links").alias("count")).join(roots, "node", "left")
             .select(F.col("node").alias("text_key"), F.coalesce("root", "node").alias("root"),
                     "count"))
    return (keyed.select("doc_id", "text_key").join(found, "text_key", "left")
            .select("doc_id", "text_key", F.coalesce("root", "text_key").alias("group"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("links")))


def keep_representatives(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all of its columns.

    It is the one with the least doc_id, then the least text_key; of rows alike in both, any.
    """
    folder = new_work_dir(docs.sparkSession, "representatives")
    find_near_duplicates(docs, similarity).write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")
    mine = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    (found.groupBy("group").agg(F.min(mine).alias("own"))
     .join(found.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
           .select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
                   .alias("own"), "rows"), "own")
     .select(F.struct("own.*", "rows").alias("__own")).write.parquet(f"{folder}/kept"))
    kept = docs.sparkSession.read.parquet(f"{folder}/kept")
    key = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))

    def rows_of(part):
        return docs.join(part, docs["doc_id"].eqNullSafe(part["__own.doc_id"])
                         & (key == part["__own.text_key"]))

    again = rows_of(kept.where("__own.rows > 1")).dropDuplicates(["__own"]).drop("__own")
    return rows_of(kept.where("__own.rows = 1")).drop("__own").unionByName(again)
