"""Archives of pages with equal payloads where ids repeat or are missing.  The pages are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicstar.llm import captures
from civicstar.session import new_work_dir


@pytest.mark.parametrize("most", [1, 1000])
def test_one_page_of_each_payload_holds_it(spark, monkeypatch, most):
    monkeypatch.setattr(captures, "HOT_PAGES", most)
    one, two = "<p>" + "x" * 200, "<p>" + "y" * 200
    pages = [(3, "http://a.org/", one), (3, "http://a.org/", one), (8, "http://a.org/8", one), (None, "http://a.org/n", one),
             (5, "http://a.org/5", two), (None, "http://a.org/m", two), (6, "http://a.org/6", "short"),
             (7, "http://a.org/7", "short"), (9, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    archives = captures.write_archives(table, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))),
                                       new_work_dir(spark, "archives"))
    kinds = Counter()
    for row in archives.collect():
        for _, headers, _ in captures.read_records(row["archive"]):
            kinds[headers["WARC-Type"], headers.get("WARC-Refers-To")] += 1
    assert kinds == {("response", None): 5, ("revisit", "<urn:page:3>"): 3, ("revisit", "<urn:page:5>"): 1}


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archives = captures.write_archives(none, F.timestamp_seconds("page_id"), new_work_dir(spark, "archives"))
    assert archives.count() == 0 and captures.index_captures(archives).count() == 0


def test_no_capture_is_lost_in_a_long_range(spark):
    pages = spark.range(20_003, numPartitions=2).selectExpr("id as page_id", "concat('http://a.org/', id) as url", "'' as html")
    archives = captures.write_archives(pages, F.timestamp_seconds("page_id"), new_work_dir(spark, "archives"))
    found = captures.index_captures(archives)
    assert found.count() == found.select("page_id").distinct().count() == 20_003
