"""Per-cycle ZIP archives: the named member of each archive, as numbered lines.

A ZIP is not splittable, so each archive is one unit of work: the archive
paths (not their bytes) are spread over tasks, and each task streams its
archives' members line by line in Arrow batches.  No archive passes through
the driver, and no archive's content becomes one huge row.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What reading an absent, damaged, encrypted or unknown kind of archive raises.
UNREADABLE = (OSError, EOFError, RuntimeError, NotImplementedError, zipfile.BadZipFile, zlib.error)
LINES_SCHEMA = ("archive string, file_name string, line_no long, line string, "
                "error string")
BATCH_LINES = 20_000


def _open_binary(path: str):
    """Open a local path or a file-system URI for random access."""
    if path.startswith("file:"):
        local = path[len("file://"):] if path.startswith("file://") else path[len("file:"):]
        return open(local, "rb")
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def default_member(archive_path: str) -> str:
    """The member named like the archive: ``indiv22_000.zip`` holds ``indiv22_000.txt``."""
    base = archive_path.rsplit("/", 1)[-1]
    return (base[:-4] if base.lower().endswith(".zip") else base) + ".txt"


def _archive_lines(path: str, member_for: Callable[[str], str]) -> Iterator[pd.DataFrame]:
    """The member's lines, or one row with an error.  The member is first unpacked once without keeping
    anything, so that damage further down doesn't show only after earlier lines have been passed on."""
    member = member_for(path)
    try:
        with _open_binary(path) as raw, zipfile.ZipFile(raw) as archive:
            if member not in archive.namelist():
                yield pd.DataFrame({"archive": [path], "file_name": [member], "line_no": [None],
                                    "line": [None],
                                    "error": [f"member {member} not found in archive"]})
                return
            with archive.open(member) as handle:
                while handle.read(1 << 20):
                    pass
            with archive.open(member) as handle:
                text = io.TextIOWrapper(handle, encoding="utf-8", errors="replace", newline=None)
                buf_no, buf_line, n = [], [], 0
                for line in text:
                    n += 1
                    buf_no.append(n)
                    buf_line.append(line.rstrip("\n"))
                    if len(buf_no) >= BATCH_LINES:
                        yield pd.DataFrame({"archive": path, "file_name": member,
                                            "line_no": buf_no, "line": buf_line, "error": None})
                        buf_no, buf_line = [], []
                if buf_no:
                    yield pd.DataFrame({"archive": path, "file_name": member,
                                        "line_no": buf_no, "line": buf_line, "error": None})
    except UNREADABLE as exc:
        yield pd.DataFrame({"archive": [path], "file_name": [member], "line_no": [None],
                            "line": [None], "error": [f"{type(exc).__name__}: {exc}"]})


def zip_member_lines(spark: SparkSession, paths: str | Sequence[str],
                     member_for: Callable[[str], str] = default_member,
                     path_glob: str = "*.zip") -> DataFrame:
    """Numbered lines of the chosen member of every archive, plus one row with
    ``error`` set (and no line) for an archive that lacks it or cannot be read."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", path_glob)
               .load(paths).select("path"))
    n = max(1, min(listing.count(), spark.sparkContext.defaultParallelism * 4))
    spread = listing.repartition(n, "path")

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                yield from _archive_lines(path, member_for)

    out = spread.mapInPandas(stream, LINES_SCHEMA)
    return out.withColumn("line_no", F.col("line_no").cast("bigint"))
