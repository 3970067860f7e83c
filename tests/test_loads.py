"""Feed loads in which some files are bad: only their own cycle suffers.  All files are made up."""

import os
import tempfile
import zipfile
import zlib

from civicstar.plans import load_jobs
from civicstar.plans.warehouse import Warehouse
from civicstar.tables import CANDIDATE

WIDTH = len(CANDIDATE.columns)


def line(name, width=WIDTH):
    return "|".join([name] + ["x"] * (width - 1))


def land(root, name, lines):
    with open(os.path.join(root, name), "w") as fh:
        fh.write("\n".join(lines))


def load(spark, job, root):
    wh = Warehouse.create(spark)
    table, status = job(spark, root, CANDIDATE, warehouse=wh, expected_cycles=["2018", "2020", "2022", "2024"])
    files = {r["source_file_name"]: (r["rows_loaded"], r["malformed_lines"], r["empty_lines"])
             for r in spark.table("raw.candidate_load_files").collect()}
    rows = sorted((r["cand_id"], r["source_file_year"], r["source_file_name"], r["source_file_row_number"])
                  for r in table.collect())
    return rows, {r["cycle"]: r for r in status.collect()}, files


def test_unreadable_file_costs_its_own_cycle(spark):
    root = tempfile.mkdtemp(prefix="loads-")
    land(root, "cn18_1.txt", [line("A"), "short|line", "", line("B")])
    land(root, "cn18_2.txt", [line("C"), line("C", WIDTH + 1), '"broken', line("C")])
    land(root, "cn20_1.txt", [line("D")] * 3)
    land(root, "cn22_1.txt", [line("E")])
    # A checksum beside the file that doesn't fit its content makes reading it fail.
    with open(os.path.join(root, ".cn20_1.txt.crc"), "wb") as fh:
        fh.write(b"crc\x00" + (512).to_bytes(4, "big") + b"\x00\x01\x02\x03")
    rows, status, files = load(spark, load_jobs.load_feed_files, root)
    assert rows == [("A", "2018", "cn18_1.txt", 1), ("B", "2018", "cn18_1.txt", 4), ("C", "2018", "cn18_2.txt", 1),
                    ("C", "2018", "cn18_2.txt", 4), ("E", "2022", "cn22_1.txt", 1)]
    assert files == {"cn18_1.txt": (2, 1, 1), "cn18_2.txt": (2, 2, 0), "cn22_1.txt": (1, 0, 0)}
    assert {c: r["status"] for c, r in status.items()} == {"2018": "ok", "2020": "error", "2022": "ok",
                                                           "2024": "missing"}
    assert status["2018"]["lines_skipped"] == 3 and status["2020"]["error"]


def test_damaged_archive_leaves_no_lines(spark):
    root = tempfile.mkdtemp(prefix="zips-")
    for name, count in (("cn18_1", 2), ("cn20_1", 60_000), ("cn20_2", 1)):
        with zipfile.ZipFile(os.path.join(root, f"{name}.zip"), "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(f"{name}.txt", "\n".join(line(f"{zlib.crc32(b'%d' % i)}") for i in range(count)))
    path = os.path.join(root, "cn20_1.zip")
    content = bytearray(open(path, "rb").read())
    content[-2000:-1500] = bytes(500)
    with open(path, "wb") as fh:
        fh.write(content)
    rows, status, files = load(spark, load_jobs.load_zip_archives, root)
    assert sorted(r[2] for r in rows) == ["cn18_1.txt", "cn18_1.txt", "cn20_2.txt"]
    assert files == {"cn18_1.txt": (2, 0, 0), "cn20_1.txt": (0, 0, 0), "cn20_2.txt": (1, 0, 0)}
    assert status["2020"]["status"] == "error" and status["2018"]["status"] == "ok"


def test_no_files_at_all(spark):
    rows, status, files = load(spark, load_jobs.load_feed_files, tempfile.mkdtemp(prefix="loads-"))
    assert rows == [] and files == {} and {r["status"] for r in status.values()} == {"missing"}
