"""Find benchmark items in documents, also where they were reworded.

Passages are vectors of hashed words weighted by rarity.  A randomised singular value
decomposition over all documents gives a latent space in which each axis has equal variance.
Windows of every text are searched for the directions of the benchmark items there; what is
close enough is compared word by word through the longest common subsequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicstar.llm.sums import corpus_sums
from civicstar.llm.words import Texts, find_words, hash_spans, mix, text_blocks

#: The strongest axes tell languages and styles apart, not passages; the next ones are used.
COMMON_AXES, AXES = 8, 44
PROBES = COMMON_AXES + AXES
BUCKETS = 1 << 14
PASSAGE_WORDS = 32
#: Windows begin and end at every fourth word of a text.
STEP = 4
#: Shorter items can't be told from common phrases and are never found.
LEAST_WORDS = 5
#: Least cosine between a window and an item, and least share of the item's rarity in its words.  Both are
#: far below what the subsequence check asks for, so that it decides.
COSINE = 0.5
RARITY_SHARE = 0.5
#: Share of an item's words that a text must have in order, with and without the item's answer.
SHARE_WITH_ANSWER, SHARE_ALONE = 0.5, 0.7
ANSWER_SHARE = 0.6


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without regard to A-Z case, and each text's range of them."""
    words = find_words(texts.data, texts.bounds)
    return hash_spans(texts.data, words.start, words.end, lower=True), words.first


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int32)


def in_rows(buckets: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words in rows of ``width``, filled up with BUCKETS, and its range of rows."""
    counts = np.diff(first)
    rows = np.concatenate(([0], np.cumsum(-(-counts // width))))
    filled = np.full(rows[-1] * width, BUCKETS, np.int32)
    filled[np.arange(len(buckets)) + np.repeat(rows[:-1] * width - first[:-1], counts)] = buckets
    return filled.reshape(-1, width), rows


def row_sums(space: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the vectors of each row's buckets."""
    total = space.take(rows[:, 0], axis=0)
    for column in rows.T[1:]:
        total += space.take(column, axis=0)
    return total


def latent_space(docs: DataFrame) -> np.ndarray:
    """A vector for each word bucket, from all documents, and zeros for no word.

    With A the passages' matrix and G random, one pass sums A'AG over the tasks; the eigenvectors
    of A'A follow from it and G alone.  Dividing by the singular values makes the axes equal.
    """
    texts = docs.select("text")

    def count(batches):
        return sum((np.bincount(_bucket(word_hashes(block)[0]), minlength=BUCKETS)
                    for block in text_blocks(batches)), np.zeros(BUCKETS, np.int64))

    counts = corpus_sums(texts, count, BUCKETS, "int64")
    rarity = np.sqrt(max(counts.sum(), 1) / BUCKETS / (1 + counts)).astype(np.float32)
    probe = np.random.default_rng(11).standard_normal((BUCKETS, PROBES)).astype(np.float32)
    weighted = np.vstack((probe * rarity[:, None], np.zeros((1, PROBES), np.float32)))

    def project(batches):
        total = np.zeros((PROBES, BUCKETS + 1))
        for block in text_blocks(batches, most=1 << 20):
            hashes, first = word_hashes(block)
            if not len(hashes):
                continue
            passages, _ = in_rows(_bucket(hashes), first, PASSAGE_WORDS)
            for axis, sums in zip(total, np.ascontiguousarray(row_sums(weighted, passages).T)):
                axis += np.bincount(passages.ravel(), np.repeat(sums, PASSAGE_WORDS), BUCKETS + 1)
        return (total[:, :-1].T * rarity[:, None]).ravel()

    image = corpus_sums(texts, project, BUCKETS * (PROBES), "float32")
    image = image.reshape(BUCKETS, -1).astype(float)
    core = probe.T.astype(float) @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values.max(), 1e-9) * 1e-9
    left, size, _ = np.linalg.svd(image @ (vectors[:, kept] / np.sqrt(values[kept])),
                                  full_matrices=False)
    used = slice(COMMON_AXES, COMMON_AXES + AXES)
    axes = left[:, used] / np.maximum(size[used], 1e-9)
    scale = np.sqrt(max(counts.sum() / PASSAGE_WORDS, 1))
    space = np.zeros((BUCKETS + 1, AXES), np.float32)
    space[:-1, :axes.shape[1]] = axes * rarity[:, None] * scale
    return space


@dataclass
class Items:
    """Benchmark items as the search needs them, shortest first.

    ``found`` marks the hash bits of each item's words under its own salt.
    """

    item_ids: list[int | None]
    words: list[np.ndarray]
    vectors: np.ndarray
    rarity: np.ndarray
    space: np.ndarray
    weights: np.ndarray
    found: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(w) for w in self.words], np.int64)


def prepare_items(benchmark: DataFrame, docs: DataFrame) -> Items:
    """Items with their latent vectors; repeated rows and null ids, which stay null, count like any other."""
    table = benchmark.select("item_id", "text").toArrow()
    items = [(len(h), item_id, h)
             for block in text_blocks(table.to_batches())
             for hashes, first in [word_hashes(block)]
             for item_id, low, high in zip(block.rows["item_id"].to_pylist(), first, first[1:])
             for h in [hashes[low:high]] if len(h) >= LEAST_WORDS]
    items.sort(key=lambda x: (x[0], x[1] is None, x[1] or 0))
    words = [h for _, _, h in items]
    space = latent_space(docs) if items else np.zeros((BUCKETS + 1, AXES), np.float32)
    weights = np.linalg.norm(space, axis=1)
    vectors = np.array([space[_bucket(h)].sum(axis=0) for h in words]).reshape(-1, AXES)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    found = np.zeros(1 << 22, bool)
    for i, h in enumerate(words):
        found[_own(h, np.full(len(h), i))] = True
    return Items([x[1] for x in items], words, vectors.astype(np.float32),
                 np.array([weights[_bucket(h)].sum() for h in words]), space, weights, found)


def _own(hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(item.astype(np.uint64) + np.uint64(1))) >> np.uint64(42)


def candidates(hashes: np.ndarray, first: np.ndarray,
               items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word and last word of each window that may hold the item."""
    rows, row_first = in_rows(_bucket(hashes), first, STEP)
    sums = np.zeros((AXES, len(rows) + 1))
    np.cumsum(row_sums(items.space, rows).T, axis=1, dtype=float, out=sums[:, 1:])
    sums = np.ascontiguousarray(sums.T)
    text = np.repeat(np.arange(len(first) - 1), np.diff(row_first))
    sizes, out, low = items.sizes, [], 0
    while low < len(sizes):
        size = int(sizes[low])
        high = int(np.searchsorted(sizes, size * 5 // 4 + 1))
        wide = -(-size // STEP)
        at = np.arange(0, len(rows), max(1, wide // 4))
        own = text[at]
        end = np.minimum(at + wide, row_first[own + 1])
        at = np.maximum(end - wide, row_first[own])
        windows = (sums[end] - sums[at]).astype(np.float32)
        length = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        close = windows @ items.vectors[low:high].T >= COSINE * np.maximum(length, 1e-9)[:, None]
        window, item = np.nonzero(close)
        item += low
        own = own[window]
        begin = first[own] + np.maximum((at[window] - row_first[own]) * STEP - size // 2, 0)
        reach = begin[:, None] + np.arange(2 * size + size // 4)
        inside = reach < first[own + 1][:, None]
        words = hashes[np.minimum(reach, len(hashes) - 1)]
        hit = inside & items.found[_own(words, item[:, None])]
        share = (items.weights[_bucket(words)] * hit).sum(axis=1) / items.rarity[item]
        kept = share >= RARITY_SHARE
        out.append((item[kept], begin[kept], begin[kept] + inside[kept].sum(axis=1)))
        low = high
    return tuple(np.concatenate(x) for x in zip(*out))


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table being one whole number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if place := places.get(word):
            met = row & place
            row = (row + met | row - met) & full
    return len(item) - row.bit_count()


def find_items(block: Texts, items: Items) -> dict[tuple[int, int], float]:
    """The share of the item's words found in order, by text and item."""
    hashes, first = word_hashes(block)
    if not len(hashes) or not items.words:
        return {}
    found: dict[tuple[int, int], float] = {}
    for item, low, high in zip(*(x.tolist() for x in candidates(hashes, first, items))):
        key = int(np.searchsorted(first, low, "right")) - 1, item
        if found.get(key, 0) == 1:
            continue
        words = items.words[item]
        share = common_subsequence(words, hashes[low:high]) / len(words)
        if share < SHARE_ALONE:
            answer = words[-max(3, len(words) // 4):]
            in_answer = common_subsequence(answer, hashes[low:high]) / len(answer)
            if share < SHARE_WITH_ANSWER or in_answer < ANSWER_SHARE:
                continue
        found[key] = max(found.get(key, 0), share)
    return found


def find_leaks(docs: DataFrame, items: Items) -> DataFrame:
    """Rows of doc_id, item_id and share for every item that a document holds.

    An item counts as held if 70 % of its words follow in order within about twice its length;
    or half of them, provided that they include most of its last quarter, where the answer is.
    """
    def search(batches):
        for block in text_blocks(batches, most=1 << 19):
            found = find_items(block, items)
            if found:
                texts = pa.array([text for text, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [block.rows["doc_id"].take(texts),
                     pa.array([items.item_ids[item] for _, item in found], pa.int64()),
                     pa.array(list(found.values()), pa.float64())],
                    ["doc_id", "item_id", "share"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, share double")


def drop_leaks(docs: DataFrame, items: Items) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all of their columns."""
    def keep(batches):
        for block in text_blocks(batches, most=1 << 19):
            clean = np.ones(len(block.bounds) - 1, bool)
            clean[[text for text, _ in find_items(block, items)]] = False
            yield block.rows.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)
