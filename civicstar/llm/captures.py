"""Web archives of page captures, and one index over all of them in URL order.

Tasks write gzipped WARC archives to the shared folder.  Reading an archive back gives a run:
its captures sorted by URL key and time.  The runs are cut at common key bounds and each range
is merged by a loser tree, so that no task needs more than its range and nothing is sorted twice.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.files import shared_files
from civicstar.operators.lookups import join_spread
from civicstar.session import new_work_dir

#: Equal payloads of at least so many bytes are stored once.
#: Pages with one payload that a single task may hold.
HOT_PAGES = 2000
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 64 << 20
RANGE_ROWS = 50_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured string, page_id long, url string, payload_bytes long, "
           "payload_digest string, record_type string, refers_to long, archive string, "
           "record_offset long")
_FIELDS = [part.split()[0] for part in CAPTURE.split(", ")]
_TYPES = {"string": pa.string(), "long": pa.int64()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, CAPTURE.split(", "))])


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that the pages of a domain sort together."""
    try:
        parts = urlsplit(url or "")
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def _record(row: dict) -> bytes:
    """A gzip member with one WARC record; a revisit has the HTTP header only."""
    payload = row["html"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    stamp = "{}-{}-{}T{}:{}:{}Z".format(*re.fullmatch(r"(\d{4})" + r"(\d\d)" * 5,
                                                      row["captured"]).groups())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {stamp}",
             "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if row["url"] is not None:
        target = re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", row["url"])
        lines.append(f"WARC-Target-URI: {target}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, captured: Column, folder: str,
                   most: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page; returns the archives' paths in the column ``archive``.

    Of pages with equal payloads of 100 bytes or more, the least page_id holds the payload and
    the others refer to it; of rows that repeat it only one does.  A null page_id comes last, and pages
    without any id all keep their payload.  An archive is closed once it has ``most`` bytes.  Archives that a
    lost task left behind are in no row of the result.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", F.encode(payload, "UTF-8").alias("html"),
                        F.date_format(captured, "yyyyMMddHHmmss").alias("captured"),
                        F.sha2(payload, 256).alias("payload_digest"),
                        F.monotonically_increasing_id().alias("row"))
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")
    first = (rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
             .agg(F.min(order).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # A payload that very many pages share stays where its pages are.
    rows = (join_spread(rows, first, "payload_digest", hot_rows=HOT_PAGES)
            .withColumn("refers_to", F.when(F.col("row") != F.col("first.row"), F.col("first.page_id")))
            .drop("first", "row"))

    def write(batches):
        files, root = shared_files(folder)
        files.create_dir(root)
        out = None
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_record(batch.slice(at, 1).to_pylist()[0]))
                if out.tell() >= most:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    rows.mapInArrow(write, "archive string").write.parquet(f"{folder}-list")
    return pages.sparkSession.read.parquet(f"{folder}-list")


def read_records(archive: str) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and content block of each record of a gzipped archive."""
    files, path = shared_files(archive)
    with files.open_input_stream(path, compression=None) as stream:
        offset, rest = 0, b""
        while rest or (rest := stream.read(1 << 20)):
            member, parts, used = zlib.decompressobj(31), [], 0
            while not member.eof:
                if not rest and not (rest := stream.read(1 << 20)):
                    raise EOFError(f"{archive} ends inside a record")
                parts.append(member.decompress(rest))
                used += len(rest) - len(member.unused_data)
                rest = member.unused_data
            head, _, body = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            yield offset, headers, body[:int(headers["Content-Length"])]
            offset += used


def _page(value: str | None) -> int | None:
    number = value and value.removeprefix("<urn:page:").rstrip(">")
    return int(number) if number and number != "None" else None


def read_run(archive: str) -> list[tuple]:
    """An archive's captures in the order of the index."""
    run = []
    for offset, headers, block in read_records(archive):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].partition(":")[2]
        if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
            raise ValueError(f"{archive} has a damaged record at {offset}")
        url = headers.get("WARC-Target-URI")
        url = url and re.sub(r"%([01][0-9A-F]|20|25)", lambda m: chr(int(m[1], 16)), url)
        run.append((url_key(url), re.sub(r"\D", "", headers["WARC-Date"]),
                    _page(headers["WARC-Record-ID"]), url, size, digest, kind,
                    _page(headers.get("WARC-Refers-To")), archive, offset))
    return sorted(run, key=order)


def order(capture: tuple) -> tuple:
    """Place of a capture in the index: URL key, time, then page_id with null first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def merge_runs(runs: Iterable[Iterable[tuple]], key: Callable[[tuple], tuple]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    keys = [(0, key(x), i) if x is not None else (1, (), i) for i, x in enumerate(heads)]
    size = len(runs)
    losers = [-1] * size

    def replay(run: int) -> int:
        node = (run + size) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(size):
        winner = max(winner, replay(run))
    while size and keys[winner][0] == 0:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        head = heads[winner]
        keys[winner] = (0, key(head), winner) if head is not None else (1, (), winner)
        winner = replay(winner)


def index_captures(archives: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All captures of the archives, in the order of URL key, time and page_id.

    Partitions follow one another in that order.  The bounds between them come from a sample of
    the keys and only decide how evenly captures are spread; a URL with very many captures is
    cut by time.
    """
    spark = archives.sparkSession
    folder = new_work_dir(spark, "captures")

    def index(batches):
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                run = read_run(archive)
                yield pa.RecordBatch.from_pylist(
                    [{"archive": archive, "captures": len(run),
                      "sample": [_join(x) for x in run[len(run) % 199 // 2::199]],
                      "run": _pack(run)}])

    tasks = 4 * spark.sparkContext.defaultParallelism
    (archives.repartition(tasks, "archive")
     .mapInArrow(index, "archive string, captures long, sample array<string>, run binary")
     .write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")
    total = runs.agg(F.sum("captures")).first()[0] or 0
    ranges = -(-total // range_rows) or 1
    keys = runs.select(F.explode("sample").alias("key"))
    share = min(1.0, 100 * ranges * 199 / max(total, 1))
    sample = sorted(r["key"] for r in keys.sample(share, 1).toLocalIterator()) if ranges > 1 else []
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches):
        for batch in batches:
            for run in batch["run"]:
                run = _unpack(run)
                at = [0, *(bisect.bisect_left(run, b, key=_join) for b in bounds), len(run)]
                for i, (low, high) in enumerate(zip(at, at[1:])):
                    if low < high:
                        yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()),
                                                          "run": [_pack(run[low:high])]})

    def merge(batches):
        merged = merge_runs([_unpack(x) for b in batches for x in b["run"]], order)
        while rows := list(itertools.islice(merged, 10_000)):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _SCHEMA.types)),
                                             schema=_SCHEMA)

    return (runs.select("run").mapInArrow(cut, "part int, run binary")
            .repartitionById(len(bounds) + 1, "part").mapInArrow(merge, CAPTURE))


def _join(capture: tuple) -> str:
    return "\0".join((capture[0], capture[1], f"{(capture[2] or 0) + (1 << 63):020d}"))


def _pack(run: list[tuple]) -> bytes:
    columns = list(zip(*run)) or [()] * len(_FIELDS)
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)],
                                       schema=_SCHEMA)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, _SCHEMA, options=options) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(run: pa.BinaryScalar) -> list[tuple]:
    table = pa.ipc.open_stream(run.as_buffer()).read_all()
    return list(zip(*(column.to_pylist() for column in table.columns)))
