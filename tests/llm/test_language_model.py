"""The neural language model: normalised, aware of word order, and safe for flat vocabularies."""

import random

import numpy as np
import pytest

from civicstar.llm import language_model

SUBJECTS, VERBS, OBJECTS = (("farmer", "pilot", "baker"), ("plants", "steers", "kneads"), ("seeds", "planes", "dough"))


def sentences(rng, n):
    return " ".join(f"the {SUBJECTS[i]} {VERBS[i]} {OBJECTS[i]} daily" for i in rng.choices(range(3), k=n))


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    vectors = language_model.Vectors.start(rng.integers(0, 50, 75))
    trainer = language_model.Trainer(vectors)
    for _ in range(20):
        trainer.step(rng.integers(75, size=(64, 2)), rng.integers(75, size=64), rng)
    vectors.context, vectors.output = trainer.tables
    before = np.repeat(rng.integers(75, size=(5, 2)), len(vectors.shares), axis=0)
    found = np.exp(vectors.log_probabilities(before, np.tile(np.arange(len(vectors.shares)), 5)))
    assert found.reshape(5, -1).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_sense_scores_above_the_same_words_exchanged(spark):
    rng = random.Random(3)
    train = spark.createDataFrame([(i, sentences(rng, 20)) for i in range(200)], "doc_id long, text string")
    model = language_model.fit_language_model(train, 100_000)
    sense = sentences(rng, 20)
    exchanged = sense
    for a, b in zip(VERBS, (*VERBS[1:], VERBS[0])):
        exchanged = exchanged.replace(a, b.upper())
    rows = spark.createDataFrame([(1, sense), (2, exchanged), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    found = language_model.score_texts(rows, model).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[1] > score[2] + 10 and score[3] == score[4] < 0 and len(found) == 5


def test_words_that_all_occur_once(spark):
    docs = spark.range(12_000).selectExpr(
        "id as doc_id", "concat_ws(' ', transform(sequence(0, 99), i -> concat('w', id * 100 + i))) as text")
    model = language_model.fit_language_model(docs, 10_000)
    row = language_model.score_texts(docs.where("doc_id = 5"), model).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (101, 101, 1_212_000) and row["score"] < 0


def test_training_takes_every_word(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    model = language_model.fit_language_model(docs, 1)
    start = language_model.Vectors.start(np.ones(len(model.shares)))
    one_back = model.heads.members + len(start.shares)
    assert len(one_back) and (model.vectors.context[one_back] != start.context[one_back]).any(axis=1).all()
