"""Score texts by a unigram model and by a log-bilinear neural model learnt from the corpus.

Frequent words have vectors of their own, and more words do in a larger corpus.  All others share one
vector per ending and split its probability by their counts.  The two words before a word predict first
its group of words of like frequency and then the word in the group, so a probability is normalised over
two short lists instead of the whole vocabulary, and all words sum up to one.

Every task trains on its own texts by noise-contrastive estimation.  The vectors of all tasks are then
averaged, weighted by the root of how often a task used each, and the next round starts from the average.
Each round takes the words that the others leave, so that together they take every word of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.sums import corpus_sums
from civicstar.llm.words import Texts, find_words, hash_spans, mix, sums_by_text, text_blocks
from civicstar.session import new_work_dir

#: Rare words are told apart by their ending alone.  Vector 0 is the end of a text, then come the endings.
END, ENDINGS = 0, 48
SMOOTHING = 0.1
SIZE = 24
NOISE = 8
BATCH = 8192
ROUNDS = 2
#: Small corpora are gone through several times, until each round has had so many words.
LEAST_DRAWN = 2_000_000
_FIXED = 2.0**20
#: Slots for the counts of frequent words that each task holds; other words are joined.
SLOTS = 1 << 20
_MERGE_WORDS = 2_000_000


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """Whether a document is kept from training; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def lower_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lower-case words, their ending classes and each text's range."""
    words = find_words(texts.data, texts.bounds)
    hashes = hash_spans(texts.data, words.start, words.end, lower=True)
    last = texts.data[words.end - 1].astype(np.uint64)
    second = texts.data[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    last, second = (x + 32 * ((x > 64) & (x < 91)).astype(np.uint64) for x in (last, second))
    return hashes, (1 + mix(last * np.uint64(256) + second) % np.uint64(ENDINGS)
                    ).astype(np.int64), words.first


def count_words(docs: DataFrame, folder: str) -> DataFrame:
    """The table of words (as hashes), their ending classes and counts."""
    def merge(parts):
        words, classes, counts = (np.concatenate(x) for x in zip(*parts))
        own, at, inverse = np.unique(words, return_index=True, return_inverse=True)
        return own, classes[at], np.bincount(inverse, counts, len(own)).astype(np.int64)

    def batch_of(part):
        return pa.RecordBatch.from_arrays(
            [pa.array(part[0].view(np.int64)), pa.array(part[1].astype(np.int32)),
             pa.array(part[2])], ["word", "class", "n"])

    def count(batches):
        parts = []
        for block in text_blocks(batches):
            words, classes, _ = lower_words(block)
            own, at, n = np.unique(words, return_index=True, return_counts=True)
            parts.append((own, classes[at], n))
            if sum(len(p[0]) for p in parts) > _MERGE_WORDS:
                parts = [merge(parts)]
                if len(parts[0][0]) > _MERGE_WORDS // 2:
                    yield batch_of(parts.pop())
        if parts:
            yield batch_of(merge(parts))

    (docs.select("text").mapInArrow(count, "word long, class int, n long").groupBy("word")
     .agg(F.first("class").alias("class"), F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    return docs.sparkSession.read.parquet(f"{folder}/words")


def vocabulary_size(tokens: int) -> int:
    """How many words get vectors of their own: 1,600 of 4 million, 250,000 of 16 trillion."""
    return round(10 * tokens ** (1 / 3))


@dataclass
class Vectors:
    """What the two words before a word (``context``) say about the next (``output``).

    Member ``m`` of the vocabulary is in group ``m // width``.  ``output`` has the vectors of all groups, then
    those of the members.  Its last column is the bias, for which each context vector ends in a half.
    """

    width: int
    groups: int
    shares: np.ndarray
    context: np.ndarray
    output: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Vectors:
        """Small random vectors that give each member the probability of its count."""
        width = int(np.ceil(np.sqrt(len(counts))))
        groups = -(-len(counts) // width)
        shares = np.zeros(groups * width)
        shares[:len(counts)] = (counts + 1) / (counts + 1).sum()
        rng = np.random.default_rng(5)
        context = rng.normal(0, 0.1, (2 * len(shares), SIZE + 1)).astype(np.float32)
        context[:, -1] = 0.5
        output = rng.normal(0, 0.1, (groups + len(shares), SIZE + 1)).astype(np.float32)
        own = cls(width, groups, shares, context, output)
        output[:, -1] = own.log_shares()
        return own

    def log_shares(self) -> np.ndarray:
        """Log-probabilities of the groups and of the members in their group, by count alone."""
        group = self.shares.reshape(self.groups, -1).sum(axis=1)
        inside = self.shares / np.repeat(group, self.width)
        return np.log(np.maximum(np.concatenate((group, inside)), 1e-30))

    def guess(self, before: np.ndarray) -> np.ndarray:
        """What the words two back and one back, the columns of ``before``, make of the next."""
        return self.context[before[:, 0]] + self.context[before[:, 1] + len(self.shares)]

    def log_probabilities(self, before: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each member after the two before it."""
        found = np.empty(len(members))
        step = max(1, (1 << 22) // self.width)
        for at in range(0, len(members), step):
            order = at + np.argsort(members[at:at + step], kind="stable")
            guess, group = self.guess(before[order]), members[order] // self.width
            part = _log_share(guess @ self.output[:self.groups].T, group)
            edges = np.searchsorted(group, np.arange(self.groups + 1))
            for g in np.flatnonzero(np.diff(edges)):
                rows = slice(edges[g], edges[g + 1])
                first = self.groups + g * self.width
                part[rows] += _log_share(guess[rows] @ self.output[first:first + self.width].T,
                                         members[order[rows]] - g * self.width)
            found[order] = part
        return found


def _log_share(raw: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-softmax of each row's chosen column."""
    raw -= raw.max(axis=1, keepdims=True)
    own = raw[np.arange(len(raw)), chosen]
    return own - np.log(np.exp(raw, out=raw).sum(axis=1))


class Trainer:
    """Noise-contrastive training of one task's copy of the vectors.

    Each word is told from ``NOISE`` others.  These aren't drawn: the groups and the members of a group are so
    few that each takes part as often as it would be drawn by its count.
    """

    def __init__(self, vectors: Vectors, rate: float = 0.1):
        self.vectors, self.rate = vectors, rate
        self.tables = [vectors.context.copy(), vectors.output.copy()]
        self.squares = [np.ones_like(t) for t in self.tables]
        self.uses = [np.zeros(len(t)) for t in self.tables]
        self.log_noise = (vectors.log_shares() + np.log(NOISE)).astype(np.float32)
        self.noise = np.exp(self.log_noise)

    def step(self, before: np.ndarray, seen: np.ndarray, rng: np.random.Generator) -> None:
        """Learn from each seen member once, in random order.  Few words are taken in smaller batches."""
        order = rng.permutation(len(seen))
        size = min(BATCH, 512 + len(seen) // 64)
        for at in range(0, len(order), size):
            some = order[at:at + size]
            self._learn(before[some], seen[some])

    def _learn(self, before: np.ndarray, seen: np.ndarray) -> None:
        """Tell each seen member's group from all groups, and the member from all in its group."""
        v = self.vectors
        order = np.argsort(seen, kind="stable")
        before, (group, member) = before[order], np.divmod(seen[order], v.width)
        places = before[:, 0], before[:, 1] + len(v.shares)
        guess = self.tables[0].take(places[0], 0) + self.tables[0].take(places[1], 0)
        back = self._tell(guess, group, 0, v.groups)
        edges = np.searchsorted(group, np.arange(v.groups + 1))
        for g in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[g], edges[g + 1])
            back[rows] += self._tell(guess[rows], member[rows], v.groups + g * v.width, v.width)
        back[:, -1] = 0
        for rows in places:
            order = np.argsort(rows, kind="stable")
            own, first, n = np.unique(rows[order], return_index=True, return_counts=True)
            self._move(0, own, np.add.reduceat(back.take(order, 0), first), n)

    def _tell(self, guess: np.ndarray, own: np.ndarray, first: int, count: int) -> np.ndarray:
        """Tell each guess's ``own`` of ``count`` output vectors from noise; returns the slopes of the guesses."""
        rows = slice(first, first + count)
        target, noise, at = self.tables[1][rows], self.noise[rows], (np.arange(len(own)), own)
        # The last number of a guess is one, so what is taken off the bias is taken off each score.
        score = target.copy()
        score[:, -1] -= self.log_noise[rows]
        error = np.tanh(guess @ (score / 2).T)
        error += 1
        missed = error[at] / 2 - 1
        error *= noise / 2
        error[at] += missed
        back = error @ target
        self._move(1, rows, error.T @ guess, np.bincount(own, minlength=count) + len(own) * noise)
        return back

    def _move(self, table: int, rows: np.ndarray | slice, slopes: np.ndarray, uses: np.ndarray) -> None:
        self.squares[table][rows] += slopes**2
        self.tables[table][rows] -= self.rate * slopes / np.sqrt(self.squares[table][rows])
        self.uses[table][rows] += uses


def train_vectors(docs: DataFrame, vectors: Vectors, heads: Heads, turn: int, passes: int = 1) -> Vectors:
    """One round: every task trains on its own texts, and each vector becomes the average of all tasks.

    In each pass over its texts, a task trains on every ``ROUNDS``-th word.  Which ones depends on the pass and
    on ``turn``, so all rounds together train on each word ``passes`` times.  Sums are kept in whole numbers,
    so the order in which tasks end doesn't matter.
    """
    rows = len(vectors.context) + len(vectors.output)

    def train(batches):
        trainer = Trainer(vectors)
        rng = np.random.default_rng(7)
        for block in text_blocks(batches):
            before, members, ranges = word_triples(*lower_words(block), heads)
            place = np.arange(len(members)) - np.repeat(ranges[:-1], np.diff(ranges))
            for i in range(passes):
                some = (place + i) % ROUNDS == turn
                trainer.step(before[some], members[some], rng)
        uses = np.sqrt(np.concatenate(trainer.uses)).astype(np.int64)
        moved = (np.concatenate(trainer.tables) * _FIXED).astype(np.int64) * uses[:, None]
        return np.column_stack((moved, uses)).ravel()

    total = corpus_sums(docs.select("text"), train, rows * (SIZE + 2), "int64").reshape(rows, -1)
    uses = total[:, -1:]
    old = np.concatenate((vectors.context, vectors.output))
    new = np.where(uses > 0, total[:, :-1] / np.maximum(uses, 1) / _FIXED, old).astype(np.float32)
    context, output = np.split(new, [len(vectors.context)])
    return replace(vectors, context=context, output=output)


class Heads(NamedTuple):
    """Hashes of the words with vectors of their own, ascending, and their members."""

    words: np.ndarray
    members: np.ndarray


@dataclass
class LanguageModel:
    """Both models: word counts, the neural vectors, and log10 of the counts that share each vector."""

    words: DataFrame
    heads: Heads
    slots: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    ends: int
    vectors: Vectors
    shares: np.ndarray


def word_triples(hashes: np.ndarray, endings: np.ndarray, first: np.ndarray,
                 heads: Heads) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two members before each word or end, its own member, and each text's range of them.

    Two ends stand before the first word of a text.
    """
    members = endings.copy()
    if len(heads.words):
        at = np.minimum(np.searchsorted(heads.words, hashes), len(heads.words) - 1)
        known = heads.words[at] == hashes
        members[known] = heads.members[at[known]]
    texts = np.arange(len(first) - 1)
    line = np.full(len(hashes) + 3 * len(texts), END)
    line[np.arange(len(hashes)) + 3 * np.repeat(texts, np.diff(first)) + 2] = members
    real = np.ones(len(line), bool)
    starts = first[:-1] + 3 * texts
    real[starts] = real[starts + 1] = False
    at = np.flatnonzero(real)
    return np.column_stack((line[at - 2], line[at - 1])), line[at], first + np.arange(len(first))


def fit_language_model(docs: DataFrame, least_drawn: int = LEAST_DRAWN) -> LanguageModel:
    """Learn both models from all of ``docs``; a text's end counts as a word.

    Repeated rows all count, and null texts are empty.  Training takes every word, and those of a small
    corpus several times over, until each round has had ``least_drawn``.
    """
    folder = new_work_dir(docs.sparkSession, "language-model")
    words = count_words(docs, folder)
    ends = docs.count()
    tokens, types, sizes = ends, int(ends > 0), np.zeros((2, 1 + ENDINGS))
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        tokens, types = tokens + row["n"], types + row["types"]
        sizes[:, row["class"]] = row["n"], row["types"]
    top = words.orderBy(F.desc("n"), "word").limit(vocabulary_size(tokens)).toArrow()
    hashes, endings, n = (top[c].to_numpy() for c in ("word", "class", "n"))
    np.subtract.at(sizes, (0, endings), n)
    np.subtract.at(sizes, (1, endings), 1)
    sizes[0, END] = ends
    order = np.argsort(hashes.view(np.uint64))
    heads = Heads(hashes.view(np.uint64)[order], order + 1 + ENDINGS)
    counts = np.concatenate((sizes[0], n))
    # A vector's own word has all of its probability; an ending keeps some for unseen words.
    shares = np.log10(counts + SMOOTHING * np.concatenate(([1], sizes[1, 1:] + 1, np.ones(len(n)))))
    vectors = Vectors.start(counts)
    for turn in range(ROUNDS if tokens else 0):
        vectors = train_vectors(docs, vectors, heads, turn, max(1, -(-ROUNDS * least_drawn // tokens)))
    slots, counts = common_words(words)
    return LanguageModel(words, heads, slots, counts, tokens, types, ends, vectors, shares)


def common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words, each in the slot that its hash begins with."""
    level = F.floor(F.log2("n")).cast("int")
    room, least = SLOTS, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            least = 2 ** (row["level"] + 1)
            break
    common = words.where(F.col("n") >= least).select("word", "n").toArrow()
    keys, n = (common[c].to_numpy() for c in ("word", "n"))
    order = np.lexsort((keys, n))
    keys, n = keys[order].view(np.uint64), n[order]
    slots, counts = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)
    place = keys >> np.uint64(44)
    slots[place], counts[place] = keys, n
    return slots, counts


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each row of ``docs``.

    Scores are log10-probabilities of the whole text with its end.  Null texts are empty.  Words
    whose counts a task doesn't hold are joined with the table of all words.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "text-scores")
    heads, slots, counts = model.heads, model.slots, model.counts
    vectors, shares = model.vectors, model.shares
    logs = np.log10(counts + SMOOTHING)
    end_log = np.log10(model.ends + SMOOTHING)
    end_known = int(model.ends > 0)

    def score(batches):
        for block in text_blocks(batches):
            hashes, endings, first = lower_words(block)
            place = (hashes >> np.uint64(44)).astype(np.int64)
            here = (slots[place] == hashes) & (counts[place] > 0)
            before, members, ranges = word_triples(hashes, endings, first, heads)
            part = vectors.log_probabilities(before, members) / np.log(10) - shares[members]
            part = np.round(part * 2**20).astype(np.int64)
            log = np.round(np.where(here, logs[place], 0) * 2**20).astype(np.int64)
            rare = np.flatnonzero(~here)
            yield pa.RecordBatch.from_arrays(
                [block.rows["doc_id"], block.rows["held_out"], pa.array(np.diff(first) + 1),
                 pa.array(sums_by_text(here, first) + end_known),
                 pa.array(sums_by_text(log, first) / 2**20 + end_log),
                 pa.array(sums_by_text(part, ranges) / 2**20),
                 pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32),
                                          hashes[rare].view(np.int64))],
                ["doc_id", "held_out", "n_tokens", "known", "log", "part", "rare"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                       "text")
    (rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, known long, "
                            "log double, part double, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(model.words, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
                                F.count("n").alias("more_known")))
    log = F.col("log") + F.coalesce("more", F.lit(0.0))
    every = float(np.log10(max(model.tokens + SMOOTHING * (model.types + 1), SMOOTHING)))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log - F.col("n_tokens") * every).alias("base_score"), (log + F.col("part")).alias("score"))
