"""Ready-made jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm import (captures, decontamination, language_model, mixing, near_duplicates,
                           pseudonyms, quality, repeated_lines, resampling, secrets,
                           toxicity)
from civicstar.llm import token_shards as shards
from civicstar.session import new_work_dir
from civicstar.tables import read_table


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, rule results and the classifier's verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, base_dir, "labels"))
    return quality.score_quality(docs, model)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the least doc_id of its near-duplicate group and its links."""
    found = near_duplicates.find_near_duplicates(read_table(spark, base_dir, "documents"))
    groups = found.groupBy("group").agg(F.min("doc_id").alias("class_id"),
                                        F.count("*").alias("class_size"))
    return found.join(groups, "group").select("doc_id", "class_id", "class_size", "links")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by target weight takes."""
    mixed = mixing.mix_documents(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")


def page_capture_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and index the captures in URL order.

    Pages have no capture time; the second after 1970 that their page_id counts stands for it.
    """
    pages = read_table(spark, base_dir, "pages")
    captured = F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9)))
    archives = captures.write_archives(pages, captured, new_work_dir(spark, "archives"))
    return captures.index_captures(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured", "archive", "record_offset")


def vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file, by default for many languages, from the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and list the sequences."""
    docs = read_table(spark, base_dir, "documents")
    return shards.write_shards(docs, vocabulary(), new_work_dir(spark, "shards"))


def private_documents(spark: SparkSession, base_dir: str,
                      key: bytes = b"example key: pass your own") -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents hold, word for word or reworded."""
    docs = read_table(spark, base_dir, "documents")
    items = decontamination.prepare_items(read_table(spark, base_dir, "benchmark"), docs)
    return decontamination.find_leaks(docs, items)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of every document, from models learnt on nine tenths of them."""
    docs = read_table(spark, base_dir, "documents")
    model = language_model.fit_language_model(
        docs.where(~language_model.held_out(F.col("doc_id"))))
    return language_model.score_texts(docs, model)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labels that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs, model)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages of lines that an earlier place already has."""
    return repeated_lines.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts of strong kinds, a digest of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.STRONG]
    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(strong), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's weight and score for likeness to the benchmark, and the rank of the drawn tenth."""
    drawn = resampling.resample(read_table(spark, base_dir, "documents"),
                                read_table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
