"""Quality rules: fixed limits on a text's words, then a classifier learnt from labelled texts.

The classifier is a logistic regression on hashed word and character n-grams.  Its output is
calibrated on labelled texts that it wasn't fitted to, so the threshold is a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.words import (Texts, find_lines, find_words, hash_spans, mix, shingles,
                                 sums_by_text, text_blocks)

BUCKETS = 1 << 16
UNIT = 1 << 20
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Labelled texts used for fitting, half of each label as far as there are so many.
SAMPLE_ROWS = 4000
KEEP_FROM = 0.5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCORES = ("doc_id long, " + "".join(f"{name} long, " for name in COUNTS)
          + "base_failed boolean, kept boolean, quality double")


@dataclass
class QualityModel:
    """Weights of word and character n-gram buckets in 1/UNIT, and the calibration line."""

    words: np.ndarray
    chars: np.ndarray
    slope: float
    offset: float

    def probability(self, texts: Texts, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Calibrated probability that each text is good."""
        word_ids, word_first, char_ids, char_first = ngrams(texts, hashes, first)
        raw = np.zeros(len(first) - 1)
        for weights, ids, starts in ((self.words, word_ids, word_first),
                                     (self.chars, char_ids, char_first)):
            raw += sums_by_text(weights[ids], starts) / UNIT / np.maximum(np.diff(starts), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -50, 50)))


def ngrams(texts: Texts, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Buckets of words and word pairs, and of runs of four bytes, with each text's range."""
    pairs, at = shingles(hashes, first, 2)
    word_ids = np.zeros(2 * len(hashes), np.int64)
    word_ids[::2] = hashes >> np.uint64(48)
    word_ids[1::2] = word_ids[::2]
    word_ids[2 * at + 1] = pairs >> np.uint64(48)
    wide = np.concatenate((texts.data, np.zeros(3, np.uint8))).astype(np.uint16)
    n = len(texts.data)
    char_ids = (wide[:n] * np.uint16(40503) + wide[1:n + 1] * np.uint16(30011)
                + wide[2:n + 2] * np.uint16(10007) + wide[3:n + 3] * np.uint16(24593))
    inside = np.ones(n + 1, bool)
    for i in range(3):
        inside[np.maximum(texts.bounds[1:] - 1 - i, 0)] = False
    kept = np.flatnonzero(inside[:n])
    return word_ids, 2 * first, char_ids[kept], np.searchsorted(kept, texts.bounds)


def text_counts(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The rules' counts for each text, the hashes of its words, and where they begin."""
    data, bounds = texts.data, texts.bounds
    words = find_words(data, bounds)
    hashes = hash_spans(data, words.start, words.end)
    depth = np.zeros(len(data) + 1, np.int8)
    depth[words.start] += 1
    depth[words.end] -= 1
    char = (np.cumsum(depth[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)

    runs, at = shingles(hashes, words.first, REPEAT_WINDOW)
    owner = words.text
    twice = at[repeated(runs, owner[at])]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)

    lines = find_lines(data, bounds)
    full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[full]
    keys = mix(hash_spans(data, lines.start, lines.end)[full] ^ _salt(line_text))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    counts = {
        "n_words": words.counts,
        "word_chars": sums_by_text(char, bounds),
        "n_symbols": sums_by_text(_SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(bounds) - 1),
        "n_repeat_words": sums_by_text(np.cumsum(cover[:-1]) > 0, words.first),
    }
    return counts, hashes, words.first


def _salt(text: np.ndarray) -> np.ndarray:
    return mix(text.astype(np.uint64) + np.uint64(1))


def repeated(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys occur more than once with the same owner."""
    keys = mix(keys ^ _salt(owner))
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the classifier to at most ``sample_rows`` labelled texts; None if a label is absent.

    The sample takes the labelled ids with the smallest hashes, so a rerun takes the same.
    """
    known = (labels.where("quality in (0, 1) and doc_id is not null")
             .select("doc_id", F.col("quality").cast("int").alias("label")))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    order = F.xxhash64("doc_id")
    sample = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(sample_rows // 2)
              for label in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")

    def features(batches):
        for block in text_blocks(batches):
            words = find_words(block.data, block.bounds)
            hashes = hash_spans(block.data, words.start, words.end)
            word_ids, word_first, char_ids, char_first = ngrams(block, hashes, words.first)
            rows = []
            for i in range(len(block.bounds) - 1):
                own = [np.bincount(ids[at[i]:at[i + 1]], minlength=BUCKETS)
                       for ids, at in ((word_ids, word_first), (char_ids, char_first))]
                both = np.concatenate([n / max(n.sum(), 1) for n in own]).astype(np.float32)
                kept = np.flatnonzero(both)
                rows.append((kept.astype(np.int32).tobytes(), both[kept].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [block.rows["doc_id"], block.rows["label"],
                 pa.array([a for a, _ in rows], pa.binary()),
                 pa.array([b for _, b in rows], pa.binary())],
                ["doc_id", "label", "ids", "shares"])

    rows = texts.mapInArrow(features, "doc_id long, label int, ids binary, shares binary")
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["ids"]))
    return _fit(rows, counts) if len({r["label"] for r in rows}) == 2 else None


def _fit(rows: list, counts: dict[int, int], steps: int = 40) -> QualityModel:
    label = np.array([r["label"] for r in rows], float)
    parts = []
    for at in range(0, len(rows), 500):
        some = rows[at:at + 500]
        ids = [np.frombuffer(r["ids"], np.int32) for r in some]
        parts.append((np.repeat(np.arange(at, at + len(some), dtype=np.int32), [len(x) for x in ids]),
                      np.concatenate(ids),
                      np.concatenate([np.frombuffer(r["shares"], np.float32) for r in some])))

    def totals(weights):
        return sum(np.bincount(row, weights[ids] * shares, len(rows)) for row, ids, shares in parts)

    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    held = np.arange(len(rows)) % 5 == 0
    offset, weights, mean, spread = 0.0, *(np.zeros(2 * BUCKETS) for _ in range(3))
    pull = np.where(held, 0, balance) / max((~held).sum(), 1)
    for step in range(1, steps + 1):
        raw = totals(weights) + offset
        error = (1 / (1 + np.exp(-raw)) - label) * pull
        slope = 1e-7 * weights
        for row, ids, shares in parts:
            slope += np.bincount(ids, error[row] * shares, 2 * BUCKETS)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= 2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        offset -= 2 * error.sum()
    raw = totals(weights)
    real = np.where(label == 1, counts[1], counts[0]) * balance
    use = held if len(set(label[held])) == 2 else np.ones(len(rows), bool)
    line = calibrate(raw[use], label[use], real[use])
    weights = np.round(weights * UNIT).astype(np.int64)
    return QualityModel(weights[:BUCKETS], weights[BUCKETS:], *line)


def calibrate(raw: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted scores, by Newton's method."""
    scale = max(np.abs(raw).max(), 1e-9)
    x = np.stack([raw / scale, np.ones(len(raw))])
    weight = weight / weight.sum()
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -50, 50)))
        bend = (x * (weight * p * (1 - p))) @ x.T + 1e-4 * np.eye(2)
        line -= np.linalg.solve(bend, x @ (weight * (p - label)) + 1e-4 * line)
    return float(line[0] / scale), float(line[1])


def _judge(block: Texts, model: QualityModel | None, keep_from: float) -> dict[str, np.ndarray]:
    counts, hashes, first = text_counts(block)
    n = counts["n_words"]
    failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
    good = model.probability(block, hashes, first) if model else np.ones(len(n))
    return counts | {"base_failed": failed, "kept": ~failed & (good >= keep_from), "quality": good}


def score_quality(docs: DataFrame, model: QualityModel | None,
                  keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, verdict and probability of good quality for each row of ``docs``.

    A text fails the rules if it has under 20 words, or if over 30 % of its words lie in runs of
    8 words that it holds more than once.  A null text counts as empty.  Without a model only
    the rules decide.  Repeated rows are judged alike.
    """
    def judge(batches):
        for block in text_blocks(batches):
            columns = {"doc_id": block.rows["doc_id"]} | _judge(block, model, keep_from)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, SCORES)


def keep_good(docs: DataFrame, model: QualityModel | None,
              keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all of their columns."""
    def keep(batches):
        for block in text_blocks(batches):
            yield block.rows.filter(pa.array(_judge(block, model, keep_from)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
