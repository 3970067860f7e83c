"""Feed parsing, split-aware line numbers, ZIP members, dialects and uploads."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from civicstar.sources import dialects as DL
from civicstar.sources import feeds as S
from civicstar.sources.archives import zip_member_lines

COLS = ["a", "b", "c"]


def _lines(spark, lines):
    return spark.createDataFrame([("f.txt", i + 1, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_parser_rules(spark):
    # Made-up feed lines, some deliberately malformed.
    lines = ["x|y|z", "|y|", '"a|b"|"say ""hi"""|  NULL ', '"broken|y|z', 'x|"JR"x|z', "x|y",
             "x|y|z|w", "", " p | q |r"]
    parsed = S.parse_lines(_lines(spark, lines), COLS).orderBy("line_no").collect()
    status = [r["__status"] for r in parsed]
    assert status == ["ok", "ok", "ok", "quote", "quote", "width", "width", "empty", "ok"]
    assert (parsed[1]["a"], parsed[1]["b"], parsed[1]["c"]) == (None, "y", None)
    assert (parsed[2]["a"], parsed[2]["b"], parsed[2]["c"]) == ("a|b", 'say "hi"', None)
    assert (parsed[8]["a"], parsed[8]["b"], parsed[8]["c"]) == ("p", "q", "r")


def test_line_numbers_across_splits(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    expected = {}
    for k in range(3):
        rows = [f"file{k}|line{i}|{'x' * (i % 50)}" for i in range(1, 2001)]
        rows[10] = ""
        path = os.path.join(root, f"f{k}.txt")
        with open(path, "w") as fh:
            fh.write("\n".join(rows))
        expected[f"f{k}.txt"] = rows
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = S.numbered_lines(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {}
    for r in lines:
        got.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, rows in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(rows)}


def test_zip_members(spark):
    root = tempfile.mkdtemp(prefix="zips-")
    with zipfile.ZipFile(os.path.join(root, "indiv20_000.zip"), "w") as zf:
        zf.writestr("indiv20_000.txt", "a|b|c\nd|e|f\n")
    with zipfile.ZipFile(os.path.join(root, "indiv22_000.zip"), "w") as zf:
        zf.writestr("other.txt", "x")
    out = zip_member_lines(spark, root).orderBy("archive", "line_no").collect()
    good = [(r["file_name"], r["line_no"], r["line"]) for r in out if r["error"] is None]
    assert good == [("indiv20_000.txt", 1, "a|b|c"), ("indiv20_000.txt", 2, "d|e|f")]
    bad = [r for r in out if r["error"] is not None]
    assert len(bad) == 1 and bad[0]["file_name"] == "indiv22_000.txt"


def test_cycle_status_and_rejects(spark):
    lines = spark.createDataFrame(
        [("indiv20_1.txt", 1, "x|y|z"), ("indiv20_1.txt", 2, "x|y"), ("indiv20_1.txt", 3, "")],
        "file_name string, line_no long, line string")
    parsed = S.parse_lines(lines, COLS)
    status = {r["cycle"]: r for r in S.cycle_status(parsed, "indiv", expected=["2020", "2022"])
              .collect()}
    assert (status["2020"]["rows_loaded"], status["2020"]["lines_skipped"],
            status["2020"]["empty_lines"]) == (1, 1, 1)
    assert status["2022"]["status"] == "missing"
    rows = S.feed_rows(parsed, COLS, "indiv").collect()
    assert rows[0]["source_file_year"] == "2020" and rows[0]["source_file_row_number"] == 1


def test_dialects_and_headed_files(spark):
    # Made-up upload lines with several delimiters.
    rows = [("u/a.csv", 1, "name;state"), ("u/a.csv", 2, '"Doe; 2";CA'), ("u/a.csv", 3, "Roe;1"),
            ("u/b.tsv", 1, "name\tstate"), ("u/b.tsv", 2, "Poe\t"), ("u/c.txt", 1, "12|3|4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string") \
        .withColumn("file_path", F.col("file_name"))
    prof = {r["file_name"]: r for r in DL.profile_dialects(lines).collect()}
    assert (prof["u/a.csv"]["delimiter"], prof["u/a.csv"]["field_count"],
            prof["u/a.csv"]["has_header"]) == (";", 2, True)
    assert prof["u/c.txt"]["delimiter"] == "|" and prof["u/c.txt"]["has_header"] is False
    got = sorted(tuple(r) for r in DL.scan_headed_files(lines, ["name", "state"]).collect())
    assert got == [("u/a.csv", 2, "Doe; 2", "CA"), ("u/a.csv", 3, "Roe", "1"),
                   ("u/b.tsv", 2, "Poe", None)]


def test_load_seed_strips_bom_and_keeps_quoted_commas(spark):
    from civicstar.sources.files import load_seed
    root = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(root, "report_type.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('\ufeffcode,name,explanation\n12C,"Pre-convention","Filed before, not after"\n')
    df = load_seed(spark, path)
    assert df.columns == ["code", "name", "explanation"]
    assert tuple(df.first()) == ("12C", "Pre-convention", "Filed before, not after")


def test_scan_feed(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(root, "indiv24_1.txt"), "w") as fh:
        fh.write("a|b|c\nbad\n|x|")
    rows = S.scan_feed(spark, root, COLS, "indiv").orderBy("source_file_row_number").collect()
    assert [(r["a"], r["b"], r["source_file_row_number"], r["source_file_year"]) for r in rows] == \
        [("a", "b", 1, "2024"), (None, "x", 3, "2024")]


def test_group_files_by_schema(spark):
    # Made-up landed lines: two files share a layout, one differs in a type.
    rows = [("a.csv", 1, "id,amount,day"), ("a.csv", 2, "1,2.5,2024-01-02"),
            ("b.csv", 1, "id,amount,day"), ("b.csv", 2, "7,10,2023-05-06"),
            ("c.csv", 1, "id,amount,day"), ("c.csv", 2, "x,1.5,2024-01-02"),
            ("d.txt", 1, "1|2|3"), ("d.txt", 2, "4|5|6")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out = {r["file_name"]: r for r in
           DL.group_files_by_schema(lines, DL.profile_dialects(lines)).collect()}
    assert out["a.csv"]["columns"] == ["id BIGINT", "amount DOUBLE", "day DATE"]
    assert out["b.csv"]["columns"] == ["id BIGINT", "amount BIGINT", "day DATE"]
    assert out["c.csv"]["columns"][0] == "id VARCHAR"
    assert out["d.txt"]["columns"] == ["column0 BIGINT", "column1 BIGINT", "column2 BIGINT"]
    assert len({r["schema_group"] for r in out.values()}) == 4
    same = DL.group_files_by_schema(lines.where("file_name != 'b.csv'").union(
        lines.where("file_name = 'a.csv'").selectExpr("'e.csv' as file_name", "line_no", "line")),
        DL.profile_dialects(lines.where("file_name != 'b.csv'").union(
            lines.where("file_name = 'a.csv'").selectExpr("'e.csv'", "line_no", "line"))))
    got = {r["file_name"]: (r["schema_group"], r["group_size"]) for r in same.collect()}
    assert got["a.csv"] == got["e.csv"] and got["a.csv"][1] == 2


def test_corrupt_archive_is_an_error_row(spark):
    root = tempfile.mkdtemp(prefix="badzip-")
    with open(os.path.join(root, "indiv20_000.zip"), "wb") as fh:
        # Made-up bytes that are not a ZIP archive.
        fh.write(b"not a zip archive")
    out = zip_member_lines(spark, root).collect()
    assert len(out) == 1 and out[0]["line"] is None and "BadZipFile" in out[0]["error"]


def test_import_reports_every_feed_and_cycle(spark):
    from collections import Counter

    from civicstar.plans import load_jobs
    from civicstar.tables import FEEDS
    root = tempfile.mkdtemp(prefix="import-")
    for f in FEEDS:
        with open(os.path.join(root, f"{f.prefix}_header_file.csv"), "w") as fh:
            fh.write(",".join(c.upper() for c in f.columns))
    # One made-up candidate line for cycle 2020; every other feed and cycle is missing.
    with open(os.path.join(root, "cn20_000.txt"), "w") as fh:
        fh.write("|".join(["H1"] + [""] * 14))
    out = load_jobs.import_all_feeds(spark, root, header_dir=root).collect()
    assert len(out) == 70
    assert Counter(r["status"] for r in out) == Counter({"missing": 69, "ok": 1})
    ok = [r for r in out if r["status"] == "ok"][0]
    assert (ok["feed"], ok["cycle"], ok["rows_loaded"]) == ("candidate", "2020", 1)
