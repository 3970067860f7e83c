"""Spelling variants against a comparison of all words.  The misspelt words are made up."""

import random
import re
from collections import Counter

from civicstar.llm.spelling import group_variants

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, word string, n long"


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain(texts, letters=6, count=5, ratio=5):
    found = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)))
    words = {word: n for word, n in found.items() if len(word) >= letters and n >= count}
    near = {word: [other for other in words if is_near(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((word, n, len(near[word]), form[word], words.get(form[word]), root(word))
                  for word, n in words.items())


def check(spark, texts, **options):
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, group_variants(docs, **options).collect())) == plain(texts, *options.values())


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    texts = [None, "", "letter7letters " * 5, "Straße straße STRAßE " * 4, "b" * 70_000 + " " + "b" * 69_999]
    for _ in range(40):
        stem = "".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9)))
        for _ in range(12):
            at = rng.randrange(len(stem))
            texts.append(" ".join([stem[:at] + rng.choice(("", "a", "b", "ÿ")) + stem[at + rng.randrange(2):]]
                                  * rng.choice((1, 5, 6, 40))))
    check(spark, texts)
    check(spark, texts, min_letters=1, min_count=1, ratio=2)


def test_chains_of_forms_lead_to_one_root(spark):
    word, texts = "abcdefgh", []
    for i in range(6):
        texts.append(f"{word} " * 2 ** (i + 1))
        word = word[:i] + "z" + word[i + 1:]
    check(spark, texts, min_letters=6, min_count=2, ratio=2)


def test_no_frequent_word(spark):
    check(spark, ["each word here is alone"])
    check(spark, [])
