"""Group the spelling variants of frequent words: words that differ in one letter.

All words form a trie, and the words read backwards form another.  Every node of both has a number,
so a place in a word is a pair of integers: the node of what is before it and the node of what is
after it.  A word gives a pair for each of its letters, with that letter skipped, and a pair for each
place between letters.  Two words that skip a letter at the same pair differ in that letter alone.  A
word that skips one where another skips none has one letter more.  So equal pairs join all near words,
and only those.

The tries are never in one place.  Words are sorted over tasks, and each task numbers the nodes that
its words begin.  A node that goes on from one task to the next has the number of the earlier task.
A pair holds at most one word for each letter of the alphabet, so no pair is a hot key.
"""

from __future__ import annotations

from math import ceil, log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstar.llm.words import Texts, Words, find_words, text_blocks
from civicstar.session import new_work_dir

MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as often as a variant its proper form occurs, at least.
FORM_RATIO = 5
_ROOT = -1
#: Bits of a node's number that count within a task.
_OWN_BITS = 40
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def letter_runs(texts: Texts) -> Words:
    """The longest runs of A-Z, a-z and U+00C0 to U+00FF, which are the characters that byte C3 opens."""
    opening = texts.data == 0xC3
    inside = _LETTER[texts.data] | opening
    inside[1:] |= opening[:-1]
    return find_words(texts.data, texts.bounds, inside)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: how often each run of at least ``min_letters`` letters occurs, A-Z in lower case."""
    def count(batches):
        for block in text_blocks(batches):
            runs = letter_runs(block)
            characters = np.concatenate(([0], np.cumsum(block.data & 0xC0 != 0x80)))
            long = characters[runs.end] - characters[runs.start] >= min_letters
            start, end = runs.start[long], runs.end[long]
            edges = np.zeros(len(block.data) + 1, np.int8)
            edges[start] += 1
            edges[end] -= 1
            letters = _LOWER[block.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]]
            offsets = np.concatenate(([0], np.cumsum(end - start)))
            words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters))
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def number_nodes(words: DataFrame, key: str, folder: str) -> tuple[DataFrame, np.ndarray]:
    """``words`` with the numbers of the trie nodes along each ``key``, stored in ``folder``.

    The second result has two rows: numbers that tasks gave to nodes begun in an earlier task, in order,
    and the numbers that these nodes have there.  It has at most a word's length of columns for a task.
    """
    def number(batches):
        last, path, free = "", [], None
        for batch in batches:
            paths = []
            for word, task in zip(batch[key].to_pylist(), batch["task"].to_pylist()):
                free = task << _OWN_BITS if free is None else free
                old = len(commonprefix((last, word)))
                new = len(word) - old
                path = [*path[:old], *range(free, free + new)]
                last, free = word, free + new
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "nodes"])

    ordered = words.repartitionByRange(key).sortWithinPartitions(key).withColumn("task", F.spark_partition_id())
    fields = ", ".join(f"{name} {kind}" for name, kind in ordered.dtypes)
    ordered.mapInArrow(number, f"{fields}, nodes array<long>").write.parquet(folder)
    stored = words.sparkSession.read.parquet(folder)
    ends = stored.groupBy("task").agg(F.min(key).alias("first"), F.max(key).alias("last"),
                                      F.max_by("nodes", key).alias("nodes")).orderBy("task").collect()
    same: dict[int, int] = {}
    for before, after in zip(ends, ends[1:]):
        for depth in range(len(commonprefix((before["last"], after["first"])))):
            node = before["nodes"][depth]
            same[(after["task"] << _OWN_BITS) + depth] = same.get(node, node)
    return stored, np.array([list(same), list(same.values())], np.int64)


def _paths(nodes: pa.Array, same: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The nodes of all words in a row, each word's after the root."""
    flat = nodes.flatten().to_numpy()
    if same.shape[1]:
        at = np.minimum(np.searchsorted(same[0], flat), same.shape[1] - 1)
        flat = np.where(same[0][at] == flat, same[1][at], flat)
    return np.insert(flat, np.cumsum(length) - length, _ROOT)


def find_places(words: DataFrame, forward: np.ndarray, backward: np.ndarray) -> DataFrame:
    """The pairs of nodes around each letter and each gap of the words.

    ``words`` has ``word, n, nodes, back_nodes``.  A word is known by ``id``, its last node, so ids are in
    the order of the words.  ``drops`` marks the last of equal letters in a row: skipping any of them gives
    the same word, which counts once.
    """
    def place(batches):
        for batch in batches:
            text = batch["word"].to_pylist()
            length = np.array([len(word) for word in text])
            ahead = _paths(batch["nodes"], forward, length)
            behind = _paths(batch["back_nodes"], backward, length)
            root = np.cumsum(length + 1) - length - 1
            letters = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
            drops = np.ones(len(letters), bool)
            drops[:-1] = letters[1:] != letters[:-1]
            drops[np.cumsum(length) - 1] = True
            for gap in (0, 1):
                places = length + gap
                word = np.repeat(np.arange(len(text)), places)
                at = np.arange(len(word)) - np.repeat(np.cumsum(places) - places, places)
                yield pa.RecordBatch.from_pydict({
                    "before": ahead[root[word] + at],
                    "after": behind[root[word] + length[word] - 1 + gap - at],
                    "gap": np.full(len(word), bool(gap)), "n": batch["n"].to_numpy()[word],
                    "id": ahead[root[word] + length[word]],
                    "drops": np.zeros(len(word), bool) if gap else drops})

    return words.select("word", "n", "nodes", "back_nodes").mapInArrow(
        place, "before long, after long, gap boolean, n long, id long, drops boolean")


def join_places(places: DataFrame) -> DataFrame:
    """``id, n_near, near_n, near``: near words at one place, and the most frequent of them with its count.

    Each place is a sorted run of rows: words that skip a letter, most frequent first, then at most one
    word that skips none.
    """
    def join(batches):
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]).to_pandas()
            columns = {name: rows[name].to_numpy() for name in rows}
            if kept is not None:
                columns = {name: np.concatenate((kept[name], columns[name])) for name in columns}
            begins = np.flatnonzero(np.diff(columns["before"]) | np.diff(columns["after"])) + 1
            whole = begins[-1] if len(begins) else 0
            kept = {name: column[whole:] for name, column in columns.items()}
            if whole:
                yield _near({name: column[:whole] for name, column in columns.items()})
        if kept is not None:
            yield _near(kept)

    order = ["before", "after", "gap", F.desc("n"), "id"]
    return (places.repartition("before", "after").sortWithinPartitions(*order)
            .mapInArrow(join, "id long, n_near long, near_n long, near long"))


def _near(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    total = len(rows["id"])
    begins = np.ones(total, bool)
    begins[1:] = (np.diff(rows["before"]) != 0) | (np.diff(rows["after"]) != 0)
    first = np.flatnonzero(begins)
    group = np.cumsum(begins) - 1
    last = np.append(first[1:], total) - 1
    skips = np.bincount(group, ~rows["gap"], len(first)).astype(np.int64)

    others = np.flatnonzero(~rows["gap"] & (skips[group] > 1))
    best = first[group[others]]
    best = np.where(best == others, best + 1, best)
    found = [(others, skips[group[others]] - 1, best)]

    longer = np.flatnonzero(rows["drops"] & rows["gap"][last][group])
    found.append((longer, np.ones(len(longer), np.int64), last[group[longer]]))
    shorter, at, count = np.unique(last[group[longer]], return_index=True, return_counts=True)
    found.append((shorter, count, longer[at]))
    who, count, best = (np.concatenate(parts) for parts in zip(*found))
    return pa.RecordBatch.from_pydict({"id": rows["id"][who], "n_near": count, "near_n": rows["n"][best],
                                       "near": rows["id"][best]})


def follow_forms(forms: DataFrame, longest: int, folder: str) -> DataFrame:
    """``id, root``: the last word of the chain of forms from each word of ``id, form``.

    Each step doubles how far all words have gone, so chains of ``longest`` forms take its logarithm.
    """
    roots = forms.withColumnRenamed("form", "root")
    for step in range(ceil(log(max(longest, 1), 2)) + 1):
        roots.write.parquet(f"{folder}/{step}")
        roots = forms.sparkSession.read.parquet(f"{folder}/{step}")
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root"))
    return roots


def group_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = FORM_RATIO) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of each frequent word of the texts.

    Words have at least ``min_letters`` letters and occur ``min_count`` times.  ``n_near`` counts the words
    that differ by one letter inserted, deleted or replaced.  ``form`` is the most frequent of them, the
    first in code-point order on a tie, if it occurs ``ratio`` times as often as the word; else it is null.
    ``root`` is the last word that forms lead to, or the word itself.  ``ratio`` must be above 1, so that
    chains end.  Null and empty texts have no words; repeated rows count each time; other columns are
    ignored.  Without frequent words the result is empty.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "spelling")
    count_words(docs, min_letters).where(F.col("n") >= min_count).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words, forward = number_nodes(counts, "word", f"{folder}/forward")
    back, backward = number_nodes(counts.select("word", F.reverse("word").alias("back")), "back",
                                  f"{folder}/backward")
    both = words.join(back.select("word", F.col("nodes").alias("back_nodes")), "word")
    best = F.max(F.struct("near_n", (-F.col("near")).alias("near")))
    near = (join_places(find_places(both, forward, backward)).groupBy("id")
            .agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    own = words.select(F.element_at("nodes", -1).alias("id"), "word", "n")
    proper = F.col("best.near_n") >= ratio * F.col("n")
    (own.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(proper, -F.col("best.near")).alias("form"), F.when(proper, F.col("best.near_n")).alias("form_n"))
     .write.parquet(f"{folder}/near"))
    found = spark.read.parquet(f"{folder}/near")
    most = found.agg(F.max("n")).first()[0] or 1
    forms = found.where("form is not null").select("id", "form")
    roots = follow_forms(forms, ceil(log(most, ratio)), f"{folder}/roots")

    def named(ids: str, name: str) -> DataFrame:
        return own.select(F.col("id").alias(ids), F.col("word").alias(name))

    changed = (found.where("form is not null").join(roots, "id").withColumnRenamed("form", "form_id")
               .withColumnRenamed("root", "root_id").join(named("form_id", "form"), "form_id")
               .join(named("root_id", "root"), "root_id"))
    kept = found.where("form is null").withColumns({"form": F.lit(None).cast("string"), "root": F.col("word")})
    columns = ["word", "n", "n_near", "form", "form_n", "root"]
    return changed.select(columns).unionByName(kept.select(columns))
