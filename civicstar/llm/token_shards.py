"""Tokenised training data in its final order: fixed-stride binary shards.

Documents are tokenised and packed into sequences of equal length.  A keyed permutation gives
every sequence a slot in the global order; slot ``s`` is found in shard ``s // per_shard`` at
byte ``s % per_shard * stride``, so a reader streams shards and resumes at any slot.
"""

from __future__ import annotations

import base64
import uuid

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstar.llm.feistel import permute_numbers
from civicstar.llm.files import shared_files
from civicstar.session import new_work_dir

#: How the vocabulary's authors split text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
#: A file of packed sequences is one row of what is broadcast.
MOST_BROADCAST_FILES = 1_000_000


class Tokenizer:
    """Byte-pair token ids of texts as little-endian uint16, closed by an id of their own."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, vocabulary.splitlines())}
        if max(ranks.values()) + 1 >= 1 << 16:
            raise ValueError("token ids must fit 16 bits, with one left to end documents")
        self.encoding = tiktoken.Encoding("shards", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})
        self.end = np.array(max(ranks.values()) + 1, "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes() + self.end


def pack_sequences(docs: DataFrame, vocabulary: bytes,
                   tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``tokens`` ids with the doc_ids in them and where each document begins.

    A task joins the documents that it reads, each closed by the end token, and cuts them into
    sequences; only its last sequence is padded with end tokens.  ``starts`` is 0 for a document
    that goes on from the sequence before.  Null texts are empty and give an end token.
    """
    stride = 2 * tokens

    def pack(batches):
        tokenizer = Tokenizer(vocabulary)
        buffer, ids, starts, rows = bytearray(), [], [], []

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                ["doc_ids", "starts", "n_tokens", "record"])

        types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                starts.append(len(buffer) // 2)
                buffer += tokenizer.encode(text.as_py() or "")
                at = 0
                while len(buffer) - at >= stride:
                    rows.append((ids, starts, tokens, bytes(buffer[at:at + stride])))
                    at += stride
                    ids, starts = ([doc_id], [0]) if len(buffer) > at else ([], [])
                    if len(rows) >= 1000:
                        yield flush()
                        rows.clear()
                del buffer[:at]
        if buffer:
            record = bytes(buffer) + tokenizer.end * (tokens - len(buffer) // 2)
            rows.append((ids, starts, len(buffer) // 2, record))
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_ids array<long>, starts array<int>, n_tokens int, record binary")


def write_shards(docs: DataFrame, vocabulary: bytes, folder: str, key: int = 1,
                 tokens: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write the shards to ``folder``; returns where each sequence is and what it holds.

    The sequences are stored before they are numbered, so that a task which runs again finds the
    same numbers.  A shard gets its name once it is complete.  No document gives no shard.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "sequences")
    pack_sequences(docs, vocabulary, tokens).write.option("compression", "zstd").parquet(
        f"{work}/packed")
    packed = spark.read.parquet(f"{work}/packed").select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (packed.groupBy("file").count().select(
        "file", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
     .write.parquet(f"{work}/files"))
    files = spark.read.parquet(f"{work}/files")
    total, parts = files.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    if parts <= MOST_BROADCAST_FILES:
        files = F.broadcast(files)
    stride = 2 * tokens

    def place(batches):
        codec = pa.Codec("zstd", compression_level=5)
        for batch in batches:
            slots = permute_numbers(batch["number"].to_numpy(), total, key)
            small = [codec.compress(record.as_buffer(), asbytes=True) for record in batch["record"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array((slots // per_shard).astype(np.int32)),
                 batch["doc_ids"], batch["starts"], batch["n_tokens"],
                 pa.array(small, pa.binary())], [*columns, "record"])

    columns = ["slot", "shard", "doc_ids", "starts", "n_tokens"]
    schema = "slot long, shard int, doc_ids array<long>, starts array<int>, n_tokens int"
    placed = (packed.join(files.select("file", "offset"), "file")
              .select((F.col("offset") + F.col("row")).alias("number"), "doc_ids", "starts",
                      "n_tokens", "record").mapInArrow(place, f"{schema}, record binary"))

    def write(batches):
        files, root = shared_files(folder)
        files.create_dir(root)
        codec = pa.Codec("zstd")
        out = draft = shard = None
        for batch in batches:
            for number, record in zip(batch["shard"].to_pylist(), batch["record"]):
                if out is None:
                    shard, draft = number, f"{root}/.{uuid.uuid4().hex}"
                    out = files.open_output_stream(draft)
                out.write(codec.decompress(record.as_buffer(), stride))
            yield batch.select(columns)
        if out is not None:
            out.close()
            files.move(draft, f"{root}/{shard_name(shard)}")

    (placed.repartitionById(-(-total // per_shard) or 1, "shard").sortWithinPartitions("slot")
     .mapInArrow(write, schema).write.parquet(f"{work}/index"))
    return spark.read.parquet(f"{work}/index").select(
        "slot", F.format_string(f"{folder}/shard-%06d.bin", "shard").alias("shard"),
        (F.col("slot") % per_shard * stride).alias("byte_offset"), "n_tokens", "doc_ids", "starts")


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
