"""Derived attributes: dates, epochs, text, hashes and UUID fields."""

import datetime as dt
import hashlib
import unicodedata

from civicstar.functions import dates as D
from civicstar.functions import hashes as H


def test_date_vector(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    r = df.select(D.day_of_week("d"), D.iso_day_of_week("d"), D.iso_year("d"), D.week_num("d"),
                  D.day_name("d"), D.month_name("d", short=True), D.quarter_label("d"),
                  D.iso_date("d")).first()
    assert tuple(r) == (0, 7, 2020, 53, "Sunday", "Jan", "Q1", "2021-01-03")


def test_epoch_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 1, 2, 3, 500000),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(D.epoch("t"), D.epoch("t", "millis"), D.epoch("t", "nanos"),
                      D.iso_time("t"), D.time_part("t", "second")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(r) == (1609635723.5, 1609635723500, 1609635723500000000, "01:02:03", 3)


def test_md5_forms(spark):
    df = spark.createDataFrame([("abc",), ("4400000000000014205",)], "s string")
    rows = df.select("s", H.md5_half("s", "low"), H.md5_half("s", "high"),
                     H.md5_number("s")).collect()
    assert (int(rows[0][1]), int(rows[0][2]), rows[0][3]) == (
        8250560606382298838, 12704604231530709392, "152195979970564155685860391459828531600")
    for r in rows:
        digest = hashlib.md5(r[0].encode()).digest()
        assert int(r[3]) == int.from_bytes(digest, "little")
        assert int(r[2]) == int.from_bytes(digest[:8], "little")
        assert int(r[1]) == int.from_bytes(digest[8:], "little")


def test_digests_and_hash(spark):
    df = spark.createDataFrame([("abc",), ("abc",), ("x",)], "s string")
    r = df.select(H.sha1("s"), H.sha256("s"), H.value_hash("s")).collect()
    assert r[0][0] == hashlib.sha1(b"abc").hexdigest()
    assert r[0][1] == hashlib.sha256(b"abc").hexdigest()
    assert r[0][2] == r[1][2] != r[2][2]


def test_uuid_fields(spark):
    df = spark.createDataFrame([("01a19cb3-ee00-7e8c-50e5-22d2c73b95e7",),
                                ("01a19cb3-ee00-4899-f72c-a262aa51ff1c",)], "u string")
    r = df.select(H.uuid_version("u"), H.uuid_v7_timestamp("u")).collect()
    millis = int("01a19cb3ee00", 16)
    assert r[0][0] == 7 and r[0][1] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
    assert r[1][0] == 4 and r[1][1] is None
