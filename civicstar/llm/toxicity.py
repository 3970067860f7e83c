"""Toxicity scores that see through disguised spelling.

A word written with digits for letters, with gaps between its letters or with letters repeated is
a lattice of spellings.  The likeliest one under a model of letter triples is scored in its place.
The score rests on words, and beginnings of words, that labelled toxic texts have far more often
than others, and is calibrated to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.language_model import held_out
from civicstar.llm.sums import corpus_sums
from civicstar.llm.words import (Texts, Words, find_words, hash_spans, mix, shingles,
                                 text_blocks)

#: Labelled texts used for training, half of each label as far as there are so many.
SAMPLE_ROWS = 12_000
FOLDS = 5
STARTS = (4, 5, 6, 7, 8)
#: Letters that other characters stand for; the first letters of each row are a to z.
STAND_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
             "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
             "*": "aeiou", "#": "h", "€": "e"}
GAPS = ".-_*'`~ "
#: A longer run of characters may be many words, joined by signs instead of spaces.
LONGEST_WORD = 40
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27
_STANDS = np.zeros(256, bool)
_STANDS[[ord(c) for c in STAND_FOR if c.isascii()]] = True
_FILTER_BITS = 22


def fold(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A-Z and the accented capitals of Latin-1 in UTF-8 bytes."""
    capital = (data > 64) & (data < 91)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)
    return data + np.uint8(32) * (capital | accented)


def features(data: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys of whole words and of their beginnings, with the index of the word each is from."""
    out = [(hash_spans(data, words.start, words.end), np.arange(len(words.start)))]
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    begin = np.zeros(len(words.start), np.uint64)
    for i in range(max(STARTS)):
        begin |= padded[words.start + i].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in STARTS:
            at = np.flatnonzero(words.end - words.start > i + 1)
            out.append((mix(begin[at] + np.uint64(i)), at))
    return out


def disguised(texts: Texts, words: Words, letter: np.ndarray) -> list[tuple[int, str]]:
    """Text and spelling of what may be a disguised word."""
    data, n = texts.data, len(texts.data)
    if not len(words.start):
        return []
    digit = (data >= 48) & (data < 58)
    other = ~letter & (data > 32)
    odd = np.zeros(n, bool)
    odd[:-1] |= other[:-1] & letter[1:]
    odd[1:] |= digit[1:] & letter[:-1]
    odd[1:] |= (data[1:] > 96) & (data[1:] < 123) & (data[1:] == data[:-1])
    stands = _STANDS[data]
    # A word of digits and at most one sign is a number or a price.
    worth = np.concatenate(([0], np.cumsum(2 * letter + (stands & ~digit))))
    at = np.unique(np.searchsorted(words.start, np.flatnonzero(odd | stands), "right") - 1)
    at = at[worth[words.end[at]] - worth[words.start[at]] > 1]
    size = words.end - words.start
    owner = words.text
    spans = [(at_, at_) for at_ in at[size[at] > 2].tolist()]
    single = (size == 1) & (data[words.start] > 32)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).astype(np.int8)))
    for low, high in edges.reshape(-1, 2).tolist():
        for text in range(owner[low], owner[high - 1] + 1):
            a, b = max(low, words.first[text]), min(high, words.first[text + 1])
            if b - a >= 3:
                spans.append((int(a), int(b) - 1))
    return [(int(owner[a]), data[words.start[a]:words.end[b]].tobytes().decode("utf-8", "replace"))
            for a, b in spans]


class Speller:
    """Finds the likeliest plain spelling under a model of letter triples.

    A space between letters is a gap in a word or the end of one.  In a long run without spaces so is any
    sign that stands for no letter.
    """

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape((SYMBOLS,) * 3) + 0.1
        self.cost = (-np.log(counts / counts.sum(axis=2, keepdims=True))).tolist()
        self._remembered = lru_cache(50_000)(self._restore)

    def restore(self, written: str) -> str:
        return (self._remembered if len(written) <= 2 * LONGEST_WORD else self._restore)(written)

    def _restore(self, written: str) -> str:
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        before, joined = "", len(written) > LONGEST_WORD and " " not in written
        for char in written.lower().strip(".,;:?\"'()[]"):
            options = [(char, 0.0)] if char.isalpha() else [(c, 0.5) for c in STAND_FOR.get(char, "")]
            if char in GAPS or char == before or not options:
                options.append(("", 0.2 if char in GAPS else 1.0 if options else 4.0))
            if char == " " or joined and not char.isalnum() and char not in STAND_FOR:
                options.append((" ", 0.2))
            best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, text) in paths.items():
                for letter, price in options:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 27 * (letter != " ")
                    state = (b, c) if letter else (a, b)
                    total = cost + price + (self.cost[a][b][c] if letter else 0)
                    if state not in best or total < best[state][0]:
                        best[state] = total, (text, letter) if letter else text
            paths, before = best, char
        _, text = min(((cost + self.cost[a][b][0], text) for (a, b), (cost, text) in paths.items()),
                      key=lambda path: path[0])
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))


@dataclass
class ToxicityModel:
    """Weights of telling word features, the letter triples and the calibration."""

    keys: np.ndarray
    weights: np.ndarray
    letters: np.ndarray
    line: np.ndarray
    marks: np.ndarray = field(init=False)

    def __post_init__(self):
        self.marks = np.zeros(1 << _FILTER_BITS, bool)
        self.marks[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def word_weights(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The greatest weight among each word's features."""
        found = np.zeros(len(words.start))
        for keys, at in features(data, words):
            maybe = np.flatnonzero(self.marks[keys >> np.uint64(64 - _FILTER_BITS)])
            if len(maybe):
                place = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
                value = np.where(self.keys[place] == keys[maybe], self.weights[place], 0)
                found[at[maybe]] = np.maximum(found[at[maybe]], value)
        return found

    def evidence(self, texts: Texts, speller: Speller) -> np.ndarray:
        """For each text: its three greatest weights, its length and a constant."""
        data = fold(texts.data)
        n = len(texts.bounds) - 1
        letter = _SYMBOL[data] > 0
        runs = find_words(data, texts.bounds, letter)
        found = [(runs.text, self.word_weights(data, runs))]
        restored = [(text, speller.restore(word)) for text, word in disguised(
            Texts(texts.rows, data, texts.bounds), find_words(data, texts.bounds), letter)]
        if restored:
            batch = pa.RecordBatch.from_pydict({"text": [word for _, word in restored]})
            for block in text_blocks([batch], most=1 << 62):
                plain = find_words(block.data, block.bounds)
                owner = np.array([text for text, _ in restored])[plain.text]
                found.append((owner, self.word_weights(block.data, plain)))
        owner, weight = (np.concatenate(x) for x in zip(*found))
        some = np.flatnonzero(weight)
        order = some[np.lexsort((-weight[some], owner[some]))]
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        top = [np.bincount(owner[order[rank == k]], weight[order[rank == k]], n) for k in range(3)]
        return np.stack([*top, np.log1p(runs.counts), np.ones(n)])

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.line @ evidence, -50, 50)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame,
                       sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled texts, and letter triples from all of ``docs``.

    Labels of held-out documents are not read.  Of near copies in the sample one is used, so that
    a text with many copies doesn't make its words look telling.  One half of the sample gives
    the words' weights and the other half the calibration.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .where(~held_out(F.col("doc_id"), FOLDS))
             .select("doc_id", F.col("toxic").cast("int").alias("label")))
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(sample_rows // 2) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id")

    def sketch(batches):
        for block in text_blocks(batches):
            words = find_words(block.data, block.bounds)
            runs, at = shingles(hash_spans(block.data, words.start, words.end), words.first, 3)
            least = np.full(len(block.bounds) - 1, np.iinfo(np.uint64).max)
            np.minimum.at(least, words.text[at], runs)
            yield pa.RecordBatch.from_arrays([block.rows["doc_id"], pa.array(least.view(np.int64))],
                                             ["doc_id", "sketch"])

    single = [r["doc_id"] for r in sample.select("doc_id", "text")
              .mapInArrow(sketch, "doc_id long, sketch long")
              .groupBy(F.when(F.col("sketch") == -1, F.col("doc_id")).otherwise(F.col("sketch")))
              .agg(F.min("doc_id").alias("doc_id")).collect()]
    single = np.sort(np.array(single, np.int64))

    def gather(batches):  # the row with key 0 counts texts
        for block in text_blocks(batches):
            data = fold(block.data)
            words = find_words(data, block.bounds, _SYMBOL[data] > 0)
            ids = block.rows["doc_id"].to_numpy()
            label, text = block.rows["label"].to_numpy(), words.text
            use = np.isin(ids, single) & (mix(ids.astype(np.uint64)) % np.uint64(2) == 0)
            keys, at = (np.concatenate(x) for x in zip(*features(data, words)))
            kept = use[text[at]]
            keys, own = keys[kept], text[at][kept]
            _, once = np.unique(mix(keys ^ mix(own.astype(np.uint64) + np.uint64(1))),
                                return_index=True)
            found, place = np.unique(keys[once], return_inverse=True)
            toxic = np.bincount(place, label[own[once]], len(found)).astype(np.int64)
            other = np.bincount(place, minlength=len(found)) - toxic
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found.view(np.int64), 0)),
                 pa.array(np.append(toxic, label[use].sum())),
                 pa.array(np.append(other, (1 - label[use]).sum()))], ["key", "toxic", "other"])

    counts = (sample.mapInArrow(gather, "key long, toxic long, other long").groupBy("key")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where("toxic > 3 or key = 0").toArrow())
    keys, toxic, other = (counts[c].to_numpy() for c in ("key", "toxic", "other"))
    weights = (np.log((toxic + 0.5) / (other + 0.5)) - np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
               - np.log((toxic[keys == 0].sum() + 1) / (other[keys == 0].sum() + 1)))
    telling = (weights > 2) & (keys != 0)
    keys, weights = keys[telling].view(np.uint64), weights[telling]
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    if not len(keys):
        keys, weights = np.zeros(1, np.uint64), np.zeros(1)
    model = ToxicityModel(keys, weights, np.zeros(SYMBOLS**3), np.array([0.0, 0, 0, 0, -3]))

    def letters(batches, telling_only=False):
        total = np.zeros(SYMBOLS**3, np.int64)
        for block in text_blocks(batches):
            data = fold(block.data)
            symbols = _SYMBOL[data]
            if telling_only:
                words = find_words(data, block.bounds, symbols > 0)
                strong = np.flatnonzero(model.word_weights(data, words) > 2)
                cover = np.zeros(len(data) + 1, np.int64)
                cover[words.start[strong]] += 1
                cover[words.end[strong]] -= 1
                symbols = symbols * np.cumsum(cover[:-1])
            symbols = np.concatenate(([0, 0], symbols, [0]))
            total += np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:],
                                 minlength=SYMBOLS**3)
        total[0] = 0
        return total

    everywhere = corpus_sums(docs.select("text"), letters, SYMBOLS**3, "int64")
    toxic_words = corpus_sums(sample.where("label = 1").select("text"),
                              lambda batches: letters(batches, True), SYMBOLS**3, "int64")
    model.letters = everywhere / max(everywhere.sum(), 1) + toxic_words / max(toxic_words.sum(), 1)
    model.letters *= 1e6

    def weigh(batches):
        speller = Speller(model.letters)
        for block in text_blocks(batches):
            ids = block.rows["doc_id"].to_numpy()
            use = np.flatnonzero(mix(ids.astype(np.uint64)) % np.uint64(2) == 1)
            rows = model.evidence(block, speller).T[use].tolist()
            yield pa.RecordBatch.from_arrays(
                [block.rows["label"].take(pa.array(use)), pa.array(rows, pa.list_(pa.float64()))],
                ["label", "evidence"])

    rows = sample.mapInArrow(weigh, "label int, evidence array<double>").collect()
    if len({r["label"] for r in rows}) == 2:
        evidence = np.array([r["evidence"] for r in rows]).T
        total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        label = np.array([r["label"] for r in rows], float)
        weight = np.where(label == 1, total[1] / label.sum(), total[0] / (1 - label).sum())
        model.line = _fit(evidence, label, weight / weight.sum())
    return model


def _fit(x: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Logistic regression in which no toxic word can lower a text's score."""
    line, mean, spread = (np.zeros(len(x)) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x @ (weight * (1 / (1 + np.exp(-np.clip(line @ x, -30, 30))) - label))
        slope += 1e-4 * line
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        line -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        line[:3] = np.maximum(line[:3], 0)
    return line


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, whether it was held out, the probability of a toxic label, and the decision.

    Null and empty texts get the probability of a text without words.
    """
    def score(batches):
        speller = Speller(model.letters)
        for block in text_blocks(batches):
            found = model.probability(model.evidence(block, speller))
            yield pa.RecordBatch.from_arrays(
                [block.rows["doc_id"], block.rows["held_out"], pa.array(found),
                 pa.array((found >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id"), FOLDS)
                       .alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
