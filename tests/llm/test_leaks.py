"""Reworded benchmark items against the subsequence check run on every text and item.  All texts are made up."""

import random

import pyarrow as pa

from civicstar.llm import decontamination
from civicstar.llm.words import text_blocks


def hashes(text):
    block = next(text_blocks([pa.RecordBatch.from_pydict({"text": [text]})]))
    return decontamination.word_hashes(block)[0]


def is_held(item, text):
    """Whether some window of twice the item's length passes the check."""
    answer = item[-max(3, len(item) // 4):]
    for low in range(0, len(text), 4):
        window = text[low:low + 2 * len(item)]
        share = decontamination.common_subsequence(item, window) / len(item)
        in_answer = decontamination.common_subsequence(answer, window) / len(answer)
        if share >= decontamination.SHARE_ALONE or (share >= decontamination.SHARE_WITH_ANSWER
                                                    and in_answer >= decontamination.ANSWER_SHARE):
            return True
    return False


def test_nine_tenths_of_reworded_items_are_found(spark):
    rng = random.Random(8)
    stock = [f"w{i}" for i in range(3000)]
    common = stock[:40]

    def prose(words):
        return [rng.choice(common if rng.random() < 0.4 else stock) for _ in range(words)]

    items = [prose(rng.randrange(20, 50)) for _ in range(60)]
    texts = [prose(150) for _ in range(300)]
    for i, item in enumerate(items):
        new = [rng.choice(stock) if rng.random() < 0.3 else word for word in item]
        texts.append(prose(70) + new + prose(70))
        assert len(texts) == 301 + i
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i or None, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    prepared = decontamination.prepare_items(benchmark, docs)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, prepared).collect()}
    own = [hashes(" ".join(item)) for item in items]
    want = {(300 + i, i or None) for i in range(60) if is_held(own[i], hashes(" ".join(texts[300 + i])))}
    clean = {(i, j or None) for i in range(0, 300, 10) for j in range(60) if is_held(own[j], hashes(" ".join(texts[i])))}
    assert len(want) > 30 and not clean and len(found & want) >= 0.9 * len(want) and found <= want
