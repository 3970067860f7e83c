"""Credentials in texts, found by their form or by the parts that stand beside each other.

A strong part is reported wherever it is: a value assigned to a name such as ``password``, an access
identifier, a long hexadecimal number.  A weak part may well be harmless: a login name, a mixed run of
letters and digits, an address.  It counts only in the scope of the parts that complete it to a
credential, which are those that start within ``SCOPE`` characters of it.  A login needs a secret, a
mixed run needs an identifier, and an address needs both.

Everything is Spark SQL.  Regular expressions give the lengths of the matches and of the text between
them, and running sums turn these into positions.  Only those numbers are shuffled, by row, and one
pass in order of position joins each part to those around it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200


class Part(NamedTuple):
    """A kind of part: its pattern, the group whose length counts, the least length, its role, and a text
    that every match holds, so that other texts need no search."""

    kind: str
    pattern: str
    group: int
    least: int
    role: str
    weak: bool = False
    holds: str = ""


#: Parts in the order in which spans with one start are listed.  The first letters that a pattern allows
#: are looked at first, which takes a third of the time.
PARTS = (
    Part("assign", r"""(?=[PSTApsta])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", 2, 12, "secret"),
    Part("access", r"AKIA[A-Z0-9]+", 0, 18, "identifier", holds="AKIA"),
    Part("hex", r"[0-9a-f]{16,}", 0, 16, "secret"),
    Part("login", r"(?=[ULACulac])\b(?i:user(name)?|login|account|client_?id|access_?key(_?id)?)"
         r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 3, "identifier", True),
    Part("key", r"\b(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
         r"[A-Za-z0-9+/_-]+", 0, 20, "secret", True),
    Part("address", r"""\b[A-Za-z][A-Za-z0-9+.-]{1,9}://[^\s"'<>]+""", 0, 5, "address", True, "://"),
)
STRONG = tuple(part.kind for part in PARTS if not part.weak)


def _matches(order: int) -> Column:
    """Of each match: its number, the characters since the match before, its length, and if it counts.

    The column named like the part holds the lengths of the text between matches.
    """
    part = PARTS[order]

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all("text", F.lit(part.pattern), group), F.length)

    found = F.arrays_zip(F.slice(part.kind, 1, F.size(part.kind) - 1).alias("gap"), lengths(0).alias("length"),
                         lengths(part.group).alias("counted"))
    matches = F.transform(found, lambda m, i: F.struct(
        F.lit(order).alias("part"), i.alias("number"), m["gap"].cast("long").alias("gap"),
        m["length"].cast("long").alias("length"), (m["counted"] >= part.least).alias("counts")))
    return F.when(F.size(part.kind) > 1, matches).otherwise(F.array())


def locate_parts(docs: DataFrame) -> DataFrame:
    """Strong and weak parts of all texts with their place: ``row, doc_id, part, start, end``.

    Each row of ``docs`` also gives one row without a part, which carries its doc_id.  Matches of one
    kind never overlap.  Places count characters from 0, and the end is exclusive.
    """
    between = {part.kind: F.when(F.contains("text", F.lit(part.holds)),
                                 F.transform(F.split("text", part.pattern, -1), F.length)) for part in PARTS}
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").withColumns(between)
    own = F.array(F.lit(None).cast("struct<part:int,number:int,gap:bigint,length:bigint,counts:boolean>"))
    parts = (texts.select("row", "doc_id", F.explode(F.concat(own, *map(_matches, range(len(PARTS)))))
                          .alias("match"))
             .select("row", F.when(F.col("match").isNull(), F.col("doc_id")).alias("doc_id"), "match.*")
             .repartition("row"))
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "part").orderBy("number"))
    return (parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .where("part is null or counts").select("row", "doc_id", "part", "start", "end"))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong parts, and the weak ones that others in their scope complete to a credential.

    A weak part that starts inside a strong one is left out, and so completes nothing.
    """
    part = F.col("part")

    def is_any(test) -> Column:
        return part.isin([i for i, p in enumerate(PARTS) if test(p)])

    weak = is_any(lambda p: p.weak)
    earlier = Window.partitionBy("row").orderBy("start", "part").rowsBetween(Window.unboundedPreceding, 0)
    covered = F.max(F.when(~weak, F.col("end"))).over(earlier)
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    identifier = F.max(is_any(lambda p: p.role == "identifier")).over(near)
    secret = F.max(is_any(lambda p: p.role == "secret")).over(near)
    role = F.element_at(F.array(*[F.lit(p.role) for p in PARTS]), part + 1)
    complete = (F.when(role == "identifier", secret).when(role == "secret", identifier)
                .otherwise(identifier & secret))
    return (parts.withColumn("covered", covered)
            .where(part.isNull() | ~weak | F.col("covered").isNull() | (F.col("covered") <= F.col("start")))
            .withColumn("complete", complete).where(part.isNull() | ~weak | F.col("complete"))
            .drop("covered", "complete"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id and the credential spans of each row of ``docs``: an array of kind, start and end.

    Spans are sorted by start, then in the order of ``PARTS``.  A null or empty text has none.  Repeated
    rows each give a row, also where doc_id is null; other columns are ignored.
    """
    kinds = F.array(*[F.lit(part.kind) for part in PARTS])
    span = F.when(F.col("part").isNotNull(), F.struct("start", "part", "end"))
    return (link_parts(locate_parts(docs), scope).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("found"))
            .select("doc_id", F.transform("found", lambda s: F.struct(
                F.element_at(kinds, s["part"] + 1).alias("kind"), s["start"].alias("start"),
                s["end"].alias("end"))).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
