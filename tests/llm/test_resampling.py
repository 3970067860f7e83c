"""Resampling towards a target text against a plain computation, and checksums against zlib."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from civicstar.llm.checksums import crc32_spans
from civicstar.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, segment long"


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain(rows, target, percent, least, longest):
    """Counts, weight, score and rank by row number; ties of all keys by row number."""
    parts = [features(text, longest) for _, text in rows]
    corpus = Counter(b for _, found in parts for b in found)
    wanted = Counter(b for text in target for b in features(text, longest)[1])
    total, aim = sum(corpus.values()), sum(wanted.values())
    scored = []
    for (doc_id, _), (words, found) in zip(rows, parts):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000)
                                            / ((corpus[b] + 1) * (aim + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        name = "" if doc_id is None else doc_id
        share = (int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], 2**63 if r[0] is None else r[0]))
    ranks = [r + (i + 1 if i < len(able) * percent // 100 else None,) for i, r in enumerate(able)]
    return Counter(ranks + [r + (None,) for r in scored if r[1] < least])


def made_up(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(("The", "über", "w1", "x-y", "of", "PRICE", "é")) + str(rng.randrange(30))
                    for _ in range(rng.randrange(60)))


def check(spark, rows, target, **options):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(5)
    goal = spark.createDataFrame([(text,) for text in target], "text string")
    found = resample(docs, goal, **options)
    arguments = {"percent": 10, "least_words": 20, "longest": 1} | options
    assert Counter(map(tuple, found.collect())) == plain(rows, target, *arguments.values())


def test_draw_matches_a_plain_sort(spark):
    rows = [(i, made_up(i)) for i in range(300)]
    rows += [(i, text) for i, text in enumerate([None, "", "a" * 200_000, "word " * 20_000], 300)]
    check(spark, rows, [made_up(1000), None])
    check(spark, rows, ["the price of w1"], percent=60, least_words=3, longest=3)


def test_equal_rows_share_the_draw(spark):
    rows = [(7, made_up(7))] * 200 + [(None, made_up(8))] * 100 + [(i, made_up(i)) for i in range(20)]
    check(spark, rows, ["price"], percent=50, least_words=1)


def test_no_rows_and_no_target(spark):
    check(spark, [], ["price"])
    check(spark, [(1, "few words")], [])


def test_checksums_of_short_long_and_continued_spans():
    data = np.frombuffer(random.Random(1).randbytes(5_000), np.uint8)
    start = np.array([0, 5, 5, 100, 4_999])
    end = np.array([0, 6, 69, 4_900, 5_000])
    plain_sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
    assert crc32_spans(data, start, end).tolist() == plain_sums
    before = np.array([zlib.crc32(b"ab")] * 5, np.uint32)
    assert crc32_spans(data, start, end, before).tolist() == [
        zlib.crc32(b"ab" + data[a:b].tobytes()) for a, b in zip(start, end)]
