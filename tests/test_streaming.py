"""Streaming ingest: files landing in batches, a restart, each file exactly once."""

import os
import tempfile

from civicstar.streaming.feed_stream import malformed_counts, start_feed_stream

COLS = ["a", "b", "c"]
SCHEMA = ("a string, b string, c string, ingest_timestamp timestamp_ntz, "
          "source_file_name string, source_file_row_number bigint, source_file_year string")


def _land(folder, name, lines):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines))


def test_restart_loads_every_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    # Made-up feed files; one line in the second file is malformed.
    _land(landing, "indiv20_a.txt", ["1|x|y", "2|x|y"])
    _land(landing, "indiv20_b.txt", ["3|x|y", "", "4|x"])
    q = start_feed_stream(spark, landing, "indiv*.txt", COLS, "indiv", table, ckpt,
                          max_files_per_trigger=1)
    q.awaitTermination()
    first = malformed_counts(q)
    _land(landing, "indiv22_c.txt", ["5|x|y"])
    q = start_feed_stream(spark, landing, "indiv*.txt", COLS, "indiv", table, ckpt,
                          max_files_per_trigger=1)
    q.awaitTermination()
    out = spark.read.schema(SCHEMA).parquet(table).collect()
    got = sorted((r["a"], r["source_file_name"], r["source_file_row_number"],
                  r["source_file_year"]) for r in out)
    assert got == [("1", "indiv20_a.txt", 1, "2020"), ("2", "indiv20_a.txt", 2, "2020"),
                   ("3", "indiv20_b.txt", 1, "2020"), ("5", "indiv22_c.txt", 1, "2022")]
    assert first["malformed"] == 1 and first["empty"] == 1
