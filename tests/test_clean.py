"""Date and amount parsing, defaults and display labels."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicstar.operators.clean import (NULL_SYMBOL, display_text, fill_defaults, grouped_number,
                                       parse_amount, parse_date)


def test_parse_date(spark):
    df = spark.createDataFrame([("02292020",), ("02302020",), ("1022020",), (None,),
                                ("2024-03-01",), (" 03012024",), ("12312021",)], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, dt.date(2021, 12, 31)]


def test_parse_amount(spark):
    vals = ["-25", "1.005", "abc", "100000000", None, "  50", "25.", "1,000", "", "N/A",
            "99999999.99", "-1.005", "12.34"]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [Decimal("-25.00"), Decimal("1.01"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("50.00"), Decimal("25.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("99999999.99"), Decimal("-1.01"),
                   Decimal("12.34")]
    assert df.select(parse_amount("a")).schema[0].dataType.simpleString() == "decimal(10,2)"


def test_fill_defaults(spark):
    df = spark.createDataFrame([(None, "x"), ("y", None)], "a string, b string")
    out = fill_defaults(df, {"a": "", "b": "Unspecified"}).collect()
    assert [tuple(r) for r in out] == [("", "x"), ("y", "Unspecified")]


def test_labels(spark):
    df = spark.createDataFrame([("a\nb", 12345, -1234.5), (None, 0, 2.675)],
                               "s string, n long, x double")
    out = df.select(display_text("s"), grouped_number("n"), grouped_number("x", 2)).collect()
    assert tuple(out[0]) == ("a b", "12,345", "-1,234.50")
    assert tuple(out[1]) == (NULL_SYMBOL, "0", "2.68")


def test_captions_and_label_helpers(spark):
    from civicstar.operators.clean import date_text, padded_number, project_captions
    from civicstar.session import cluster_settings
    df = spark.createDataFrame([(3, dt.date(2024, 3, 1), "x")], "m int, d date, `a.b` string")
    out = project_captions(df.select(padded_number("m").alias("m"), date_text("d").alias("d"),
                                     "`a.b`"), {"m": "Month", "d": "Date", "a.b": "Dotted name"})
    assert out.columns == ["Month", "Date", "Dotted name"]
    assert tuple(out.first()) == ("03", "2024-03-01", "x")
    big = cluster_settings(100 * 2 ** 40)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert int(cluster_settings(1)["spark.sql.shuffle.partitions"]) == 200
