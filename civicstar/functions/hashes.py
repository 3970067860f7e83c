"""Digests, MD5 integer forms, engine hashes and UUID fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicstar.functions.dates import from_epoch_millis


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_hex(c: str | Column) -> Column:
    return F.md5(_c(c).cast("string"))


def sha1(c: str | Column) -> Column:
    return F.sha1(_c(c).cast("string"))


def sha256(c: str | Column) -> Column:
    return F.sha2(_c(c).cast("string"), 256)


def value_hash(c: str | Column, is_map: bool = False) -> Column:
    """A 64-bit hash, equal for equal values; a map is hashed as its sorted entries."""
    return F.xxhash64(F.array_sort(F.map_entries(_c(c))) if is_map else _c(c))


def _le_hex(hex_text: Column, first_byte: int, n_bytes: int) -> Column:
    """Bytes ``first_byte``.. of a hex digest, reversed into big-endian hex."""
    parts = [F.substring(hex_text, 2 * (first_byte + i) + 1, 2) for i in reversed(range(n_bytes))]
    return F.concat(*parts)


def md5_half(c: str | Column, which: str) -> Column:
    """Unsigned little-endian integer of MD5 bytes 0-7 ('high') or 8-15 ('low')."""
    first = {"high": 0, "low": 8}[which]
    return F.conv(_le_hex(md5_hex(c), first, 8), 16, 10).cast("decimal(20,0)")


def md5_number(c: str | Column) -> Column:
    """All 16 MD5 bytes as an unsigned little-endian integer, as decimal text.

    The value needs up to 39 digits, more than a decimal holds, so it is built
    as N = L * 2^64 + H from the two 64-bit halves with L split at 10^10:
    N = (La * 2^64 + q) * 10^10 + r, where q, r = divmod(Lb * 2^64 + H, 10^10).
    """
    low = md5_half(c, "low").cast("decimal(38,0)")
    high = md5_half(c, "high").cast("decimal(38,0)")
    two64 = F.lit("18446744073709551616").cast("decimal(38,0)")
    ten10 = F.lit(10_000_000_000).cast("decimal(38,0)")
    la = F.floor(low / ten10).cast("decimal(38,0)")
    lb = (low - la * ten10).cast("decimal(38,0)")
    y = (lb * two64 + high).cast("decimal(38,0)")
    q = F.floor(y / ten10).cast("decimal(38,0)")
    r = (y - q * ten10).cast("decimal(38,0)")
    head = (la * two64 + q).cast("decimal(38,0)")
    return F.when(head > 0, F.concat(head.cast("string"),
                                     F.lpad(r.cast("string"), 10, "0"))) \
        .otherwise(r.cast("string"))


def uuid_version(c: str | Column) -> Column:
    """The version digit of a UUID text (13th hex digit)."""
    hex_text = F.regexp_replace(_c(c), "-", "")
    return F.conv(F.substring(hex_text, 13, 1), 16, 10).cast("int")


def uuid_v7_timestamp(c: str | Column) -> Column:
    """The time embedded in a version-7 UUID (first 48 bits as epoch millis); NULL
    for other versions."""
    hex_text = F.regexp_replace(_c(c), "-", "")
    millis = F.conv(F.substring(hex_text, 1, 12), 16, 10).cast("bigint")
    return F.when(uuid_version(c) == 7, from_epoch_millis(millis))
