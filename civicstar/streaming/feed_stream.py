"""Continuous ingest of landed feed files with Structured Streaming.

New files in the landing folder are picked up as they arrive.  Each file is
read whole (landed feed files come in bounded chunks), split into numbered
lines, parsed with the batch parser and appended to the raw table through the
Parquet file sink.  The source's file log and the sink's commit log, both
under the checkpoint folder, make every file land exactly once across
restarts; readers of the table see only committed batches.  Malformed lines
are skipped and counted as observed metrics of each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicstar.sources.feeds import feed_rows, load_time, parse_lines

QUALITY_METRICS = "feed_line_quality"


def feed_line_stream(spark: SparkSession, landing_dir: str, file_glob: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``file_name, line_no, line`` for every file landing in ``landing_dir``."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_dir).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace(F.col("value"), r"\r?\n$", "").alias("__text"))
    return files.select("file_name", F.posexplode(F.split("__text", r"\r?\n", -1))
                        .alias("__pos", "line")) \
        .select("file_name", (F.col("__pos") + 1).cast("bigint").alias("line_no"), "line")


def start_feed_stream(spark: SparkSession, landing_dir: str, file_glob: str,
                      columns: Sequence[str], prefix: str, table_path: str,
                      checkpoint_path: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, ingest=None) -> StreamingQuery:
    """Start appending parsed feed rows to ``table_path`` (partitioned by cycle).

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the landing folder.  ``ingest`` is the load time
    stamped on the rows (default: the time the query is defined).
    """
    lines = feed_line_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    parsed = parse_lines(lines, columns).observe(
        QUALITY_METRICS,
        F.count_if(F.col("__status") == "ok").alias("rows"),
        F.count_if(F.col("__status").isin("quote", "width")).alias("malformed"),
        F.count_if(F.col("__status") == "empty").alias("empty"))
    rows = feed_rows(parsed, columns, prefix, ingest if ingest is not None else load_time())
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("source_file_year")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def malformed_counts(query: StreamingQuery) -> dict[str, int]:
    """Totals of the quality metrics over the batches this query run reported."""
    totals = {"rows": 0, "malformed": 0, "empty": 0}
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get(QUALITY_METRICS) if progress.observedMetrics \
            else None
        if metrics is None:
            continue
        for key in totals:
            totals[key] += int(metrics[key] or 0)
    return totals
