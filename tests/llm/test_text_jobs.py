"""Each text operator on small made-up rows, odd ones included, against brute force or its promise."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

import corpus_pipeline
from civicstar.llm import (captures, decontamination, jobs, language_model, mixing, near_duplicates,
                           pseudonyms, quality, repeated_lines, toxicity)
from civicstar.llm.feistel import encrypt_number, permute_numbers
from civicstar.llm.token_shards import Tokenizer, write_shards
from civicstar.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words=80, stock=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(stock)}{'abcdefgh'[rng.randrange(8)]}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, a near copy, copies, odd white space, null, empty, one long word."""
    base = [prose(i) for i in range(40)]
    near = base[0].split()
    near[40] = "changed"
    return base + [" ".join(near), base[1], base[1], None, "", " \n\t", "one", "a\n\nb é\n a",
                   "x" * 70_000, "same words " * 60, "\n".join([base[2], base[3], base[2]])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "clash") for i, t in enumerate(texts)]
    rows += [(None, texts[4], "en", "s1", 1, None), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(40)] + [(None, 1, None)], LABELS)


def test_permutations_are_one_to_one():
    for size in (1, 2, 7, 100, 1025):
        assert sorted(permute_numbers(np.arange(size), size, 3)) == list(range(size))
        assert sorted(encrypt_number(i, size, b"k") for i in range(size)) == list(range(size))


def test_quality_counts_match_a_plain_count(spark, docs, labels):
    model = quality.fit_quality_model(docs, labels)
    rows = quality.score_quality(docs, model).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == docs.count()
    for row in docs.collect():
        words = WORD.findall(row["text"] or "")
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        twice = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1
                 for j in range(i, i + 8)}
        lines = [x for x in (row["text"] or "").split("\n") if WORD.search(x)]
        found = by_id[row["doc_id"]]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"], found["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(twice), len(lines) - len(set(lines)))
        assert found["base_failed"] == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    assert quality.keep_good(docs, model).count() == sum(r["kept"] for r in rows)
    assert quality.fit_quality_model(docs, labels.where("quality = 1")) is None


def test_near_duplicates_join_copies_and_nothing_else(docs, texts):
    rows = near_duplicates.find_near_duplicates(docs).collect()
    group = {r["doc_id"]: r["group"] for r in rows}
    assert group[0] == group[40] and group[1] == group[41] == group[42]
    assert len({group[i] for i in range(40)}) == 40
    kept = near_duplicates.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["group"] for r in rows})


def test_copies_that_resemble_only_their_original_share_its_group(spark, monkeypatch):
    """Made-up copies with two changed words each, in a table of mostly other texts.

    Chunks are small, so that bands are cut as well.
    """
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 300)
    original, texts = prose(1, 100).split(), []
    for i in range(1000):
        copy, rng = list(original), random.Random(i)
        for at in rng.sample(range(100), 2):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    texts.append(" ".join(original))
    others = [f"a{i} b{i} c{i} d{i} e{i}" for i in range(4500)]
    rows = near_duplicates.find_near_duplicates(
        spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")).collect()
    runs = [{tuple(w[i:i + 5]) for i in range(96)} for w in map(str.split, texts)]
    column = {run: i for i, run in enumerate(set().union(*runs))}
    has = np.zeros((len(runs), len(column)), np.float32)
    for row, own in zip(has, runs):
        row[[column[run] for run in own]] = 1
    both, size = has @ has.T, has.sum(axis=1)
    links = (both >= 0.8 * (size[:, None] + size - both)).sum(axis=1) - 1
    joined = set(np.flatnonzero(links).tolist())
    assert len(joined) > 990
    assert len({r["group"] for r in rows if r["doc_id"] in joined}) == 1
    found = sum(r["links"] for r in rows)
    assert not any(r["links"] for r in rows if r["doc_id"] not in joined)
    assert 0.999 * links.sum() <= found <= links.sum()


def test_mixture_meets_targets(spark):
    rows = [(i, prose(i, 5 + i % 30), None, None if i % 10 == 9 else "abc"[i % 3], None, "")
            for i in range(600)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert target <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 35
        assert max(r["copies"] for r in own) <= 3


def test_repeated_passages_are_deleted_once(docs, texts):
    found = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found[0]["text"] == texts[0] and found[1]["text"] == texts[1]
    assert found[41]["text"] == "" and found[50]["text"] == ""
    assert found[43]["text"] is None and found[47]["text"] == texts[47]


def test_short_lines_around_a_repeated_long_one_go_too(spark):
    shared = ["a few words", prose(1, 60), "then three words", "and more"]
    other = ["own start", *shared, "own end"]
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, "\n".join(other))],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found[1]["text"] == "\n".join(shared) and found[1]["deleted_lines"] == 0
    assert found[2]["text"] == "own start\nown end" and found[2]["deleted_lines"] == 4


def test_shards_hold_every_document(spark, docs):
    vocabulary = jobs.vocabulary()
    tokenizer = Tokenizer(vocabulary)
    index = write_shards(docs, vocabulary, new_work_dir(spark, "shards"), tokens=64,
                         per_shard=20).orderBy("slot").collect()
    assert [r["slot"] for r in index] == list(range(len(index)))
    held = Counter()
    for row in index:
        with open(row["shard"].removeprefix("file:"), "rb") as shard:
            shard.seek(row["byte_offset"])
            held.update(np.frombuffer(shard.read(128), "<u2")[:row["n_tokens"]].tolist())
    want = Counter()
    for row in docs.collect():
        want.update(np.frombuffer(tokenizer.encode(row["text"] or ""), "<u2").tolist())
    assert held == want


def test_base_score_is_the_smoothed_unigram_model(docs):
    train = docs.where(~language_model.held_out(docs.doc_id))
    rows = language_model.score_texts(docs, language_model.fit_language_model(train, 10_000)).collect()
    tokens = [(r["doc_id"], [*WORD.findall((r["text"] or "").lower()), 0]) for r in docs.collect()]
    counts = Counter(t for i, words in tokens for t in words
                     if i is None or zlib.crc32(str(i).encode()) % 10)
    total = sum(counts.values())
    want = {i: sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in words)
            for i, words in tokens}
    for row in rows:
        assert row["base_score"] == pytest.approx(want[row["doc_id"]], abs=1e-3)
        assert row["train_tokens"] == total and row["score"] < 0


def test_disguised_insults_count(spark):
    # Insults are made up for the test.
    rng = random.Random(2)
    rows = [(i, prose(i, 60) + (" grumblehead sourface" if i % 3 == 0 else ""), None, None, None, "")
            for i in range(600)]
    rows = [(i, " ".join(rng.sample(t.split(), len(t.split()))), *rest) for i, t, *rest in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], LABELS)
    model = toxicity.fit_toxicity_model(docs, labels)
    plain = prose(9999, 60)
    new = spark.createDataFrame([(1, plain), (2, plain + " grumbl3head s0urface"),
                                 (3, plain + " g r u m b l e h e a d sourfaaace"), (4, None)],
                                "doc_id long, text string")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(new, model).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 0}


def test_disguised_words_are_found_among_others(spark):
    # Insults and texts are made up for the test.
    stock = ("you are a the and of to in is it that he was for on with as at be this have from or had "
             "by but some what there we can out other were all your when up use word how said an each "
             "she which do their time if will way about many then them would write like so these her").split()
    rows = []
    for i in range(900):
        rng = random.Random(i)
        words = rng.choices(stock, k=50) + ["grumblehead", "sourface", "zass", "stupnik"] * (i % 3 == 0)
        rows.append((i, " ".join(rng.sample(words, len(words))), None, None, None, ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(900)], LABELS)
    model = toxicity.fit_toxicity_model(docs, labels)
    plain = " ".join(stock[:50])
    new = [plain + " 455 $100 all 2024!", " ".join(plain.replace(" ", "")),
           plain + " a g r u m b l e h e a d y o u s o u r f a c e",
           " ".join((plain + " you sourface and grumblehead").replace(" ", "")),
           plain + " za$$ stuupnik",
           plain + " " + ".".join("yousourfaceandgrumblehead"), ".".join(plain.replace(" ", "")),
           plain + " you_are_a_grumbl3head_and_a_s0urface_and_all_that"]
    table = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table, model).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 0, 7: 1}


def test_leaks_are_found_word_for_word_and_reworded(spark, docs):
    items = [prose(7000 + i, 20 + i, 5000) for i in range(20)]
    changed = [" ".join("other" if j % 9 == 5 else w for j, w in enumerate(t.split())) for t in items]
    leaks = spark.createDataFrame(
        [(1000 + i, f"{prose(i + 500, 60)} {t} {prose(i + 600, 60)}", None, None, None, "")
         for i, t in enumerate(items + changed)], SCHEMA)
    every = docs.unionByName(leaks)
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "too short")],
                                      "item_id long, text string")
    prepared = decontamination.prepare_items(benchmark, every)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(every, prepared).collect()}
    want = {(1000 + i, i % 20) for i in range(40)}
    assert found <= want and len(found & want) >= 36
    assert decontamination.drop_leaks(every, prepared).count() == every.count() - len(found)


def test_pseudonyms_keep_format_validity_and_links():
    # All personal data here is made up for the test.
    names = pseudonyms.Pseudonyms(b"key")
    text = ("card 4092584840198885, again 4092-5848-4019-8885, not 2353820953013749; "
            "ann.07@example.com ANN.07@EXAMPLE.COM 1984-02-29 29.02.1984 10.1.2.3 version 2.0")
    new = names.replace(text)
    card, again, other = re.findall(r"\d{4}-?\d{4}-?\d{4}-?\d{4}", new)
    assert card != "4092584840198885" and again.replace("-", "") == card
    assert pseudonyms.check_digit(card[:-1]) == card[-1] and other == "2353820953013749"
    mail, loud = re.findall(r"\S+@\S+", new)
    assert mail.upper() == loud and not mail.startswith("ann") and "version 2.0" in new
    iso, german = re.search(r"(\S+) (\d\d\.\d\d\.\d{4})", new).groups()
    assert ".".join(reversed(iso.split("-"))) == german


def test_pseudonymised_rows_keep_all_else(docs):
    same = pseudonyms.pseudonymise(docs, b"key")
    assert same.schema == docs.schema and same.exceptAll(docs).count() == 0


def test_archives_round_trip(spark):
    big = "<p>é" + "x" * 200
    pages = [(5, "http://www.b.org/x?q=1", big), (2, "http://a.org/ b%20", big), (9, None, big),
             (3, "http://a.org/", "small"), (4, "http://a.org/", "small"), (1, "http://[bad", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    from pyspark.sql import functions as F
    archives = captures.write_archives(table, F.timestamp_seconds("page_id"),
                                       new_work_dir(spark, "archives"))
    rows = captures.index_captures(archives, range_rows=2).collect()
    assert [captures.order(tuple(r)) for r in rows] == sorted(captures.order(tuple(r)) for r in rows)
    by_id = {r["page_id"]: r for r in rows}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        row = by_id[page_id]
        assert (row["url"], row["payload_bytes"]) == (url, len(payload))
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["refers_to"] == (2 if page_id in (5, 9) else None)


def test_merge_of_runs_is_sorted():
    rng = random.Random(3)
    for count in (0, 1, 2, 5, 9):
        runs = [sorted((rng.randrange(40),) for _ in range(rng.randrange(20))) for _ in range(count)]
        assert list(captures.merge_runs(runs, lambda x: x)) == sorted(sum(runs, []))


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
    assert quality.fit_quality_model(none, labels) is None
    assert near_duplicates.keep_representatives(none).count() == 0
    assert mixing.take_mixture(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert write_shards(none, jobs.vocabulary(), new_work_dir(spark, "shards")).count() == 0
    items = decontamination.prepare_items(benchmark, none)
    assert decontamination.find_leaks(none, items).count() == 0
    assert language_model.score_texts(none, language_model.fit_language_model(none)).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(none, labels)).count() == 0


def test_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, odd_dir).columns == docs.columns
