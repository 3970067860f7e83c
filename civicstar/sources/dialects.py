"""Landing-folder text files: dialect detection, headed uploads and schema groups.

All three work on numbered lines (``file_name, line_no, line``) so every file
is processed by the cluster; only one small row per file is ever joined back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators.lookups import bounded_broadcast
from civicstar.sources.feeds import numbered_lines

# Candidate delimiters in tie-break order.
DELIMITERS = ("|", ",", "\t", ";")
# Largest per-file table broadcast back to the lines.
MAX_FILES_BROADCAST = 1_000_000


def relative_lines(spark: SparkSession, root: str, sub_dirs: Sequence[str] = ("",),
                   path_glob: str | None = None) -> DataFrame:
    """Numbered lines of the files under ``root/<sub_dir>``, named relative to ``root``."""
    root_plain = root.split(":", 1)[1] if re.match(r"^[a-z]+:", root) else root
    root_plain = root_plain.rstrip("/") + "/"
    paths = [f"{root.rstrip('/')}/{d}".rstrip("/") for d in sub_dirs]
    lines = numbered_lines(spark, paths, path_glob=path_glob)
    start = F.instr(F.col("file_path"), root_plain) + len(root_plain)
    return lines.withColumn("file_name", F.substring(F.col("file_path"), start, 1 << 30))


def _strip_quoted(line: Column) -> Column:
    return F.regexp_replace(line, r'"[^"]*"', "")


def field_count(line: Column, delimiter: str) -> Column:
    """Fields of a line under ``delimiter``, not counting delimiters inside quotes."""
    stripped = _strip_quoted(line)
    return (F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter), F.lit(""))) + 1) \
        .cast("int")


def fields_of(line: Column, delimiter: str) -> Column:
    """The fields of a line, quoted fields kept whole (quotes removed, doubled
    quotes undone)."""
    d = re.escape(delimiter)
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), line),
                               F.lit(f'{d}("(?:[^"]++|"")*+"|[^{d}]*)'), 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"') & f.endswith('"') &
                                             (F.length(f) >= 2),
                                             F.regexp_replace(F.substring(f, F.lit(2),
                                                                          F.length(f) - 2),
                                                              '""', '"')).otherwise(f))


def profile_dialects(lines: DataFrame) -> DataFrame:
    """Per file: delimiter, field count, header guess and non-empty line count.

    For each candidate delimiter the most common field count (ties: larger) is
    found over non-empty lines; the delimiter with the largest count (> 1) wins,
    ties in ``DELIMITERS`` order.  A header is guessed when
    the first line has no digit and the second line (if any) has one.
    """
    non_empty = lines.where(F.col("line") != "")
    per_delim = non_empty.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(d).alias("delimiter"),
                 field_count(F.col("line"), d).alias("fields"))
        for i, d in enumerate(DELIMITERS)])).alias("c")).select("file_name", "c.*")
    counts = per_delim.groupBy("file_name", "rank", "delimiter", "fields").agg(
        F.count(F.lit(1)).alias("n"))
    best_count = counts.groupBy("file_name", "rank", "delimiter").agg(
        F.max_by("fields", F.struct("n", "fields")).alias("fields"),
        F.max_by("n", F.struct("n", "fields")).alias("n"))
    chosen = best_count.where(F.col("fields") > 1).groupBy("file_name").agg(
        F.max_by(F.struct("delimiter", "fields"), F.struct("fields", -F.col("rank"))).alias("d"))
    shape = lines.groupBy("file_name").agg(
        F.count_if(F.col("line") != "").alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("__first"),
        F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("__second"),
        F.max("line_no").alias("__last"))
    digit = r"[0-9]"
    has_header = (~F.coalesce(F.col("__first").rlike(digit), F.lit(False)) &
                  ((F.col("__last") == 1) | F.coalesce(F.col("__second").rlike(digit),
                                                       F.lit(False))))
    out = shape.join(chosen, "file_name", "left")
    return out.select("file_name", F.col("d.delimiter").alias("delimiter"),
                      F.coalesce(F.col("d.fields"), F.lit(1)).cast("int").alias("field_count"),
                      has_header.alias("has_header"), F.col("lines").cast("bigint"))


def first_delimiter(line: Column, delimiters: Sequence[str] = (",", "\t", ";", "|")) -> Column:
    """The first of ``delimiters`` that occurs in ``line``."""
    out = None
    for d in delimiters:
        cond = F.instr(line, d) > 0
        out = F.when(cond, F.lit(d)) if out is None else out.when(cond, F.lit(d))
    return out


def scan_headed_files(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of delimited files whose first line is a header, whatever their delimiter.

    Each file's delimiter is the first candidate occurring in its header line;
    data lines are parsed as CSV with '"' quoting, fields untrimmed, empty
    fields NULL, every column text.
    """
    firsts = lines.where(F.col("line_no") == 1).select(
        "file_path", first_delimiter(F.col("line")).alias("__delim"))
    firsts = bounded_broadcast(firsts, max_rows=MAX_FILES_BROADCAST)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).join(firsts, "file_path")
    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = None
    for d in (",", "\t", ";", "|"):
        one = F.from_csv(F.col("line"), schema, {"sep": d, "quote": '"', "escape": '"',
                                                  "ignoreLeadingWhiteSpace": "false",
                                                  "ignoreTrailingWhiteSpace": "false"})
        parsed = F.when(F.col("__delim") == d, one) if parsed is None else \
            parsed.when(F.col("__delim") == d, one)
    return data.select("file_name", "line_no", parsed.alias("__row")) \
        .select("file_name", "line_no", *[F.col(f"__row.`{c}`").alias(c) for c in columns])


def header_name(text: Column) -> Column:
    """A column name from a caption: ``Amount (USD)`` gives ``amount_usd``."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), "^_|_$", "")


def scan_extracts(lines: DataFrame, columns: Sequence[str], header_line: int = 4, delimiter: str = ";",
                  null_text: str = "n/a") -> DataFrame:
    """``file_name, line_no`` and the named columns, as text, of files with a preamble.

    Each file's own header, at ``header_line``, says where a column is; captions are compared by
    ``header_name``, and the first of equal ones counts.  A column that a file lacks, a missing last field,
    an empty field and ``null_text`` are NULL.  Empty lines are left out.
    """
    names = F.transform(fields_of(F.col("line"), delimiter), header_name)
    places = lines.where(F.col("line_no") == header_line).select(
        "file_name", *[F.array_position(names, c).alias(f"__{c}") for c in columns])
    places = bounded_broadcast(places, max_rows=MAX_FILES_BROADCAST)
    data = lines.where((F.col("line_no") > header_line) & (F.col("line") != "")).join(places, "file_name")
    fields = data.withColumn("__fields", fields_of(F.col("line"), delimiter))

    def value(name: str) -> Column:
        field = F.get("__fields", F.nullif(F.col(f"__{name}"), F.lit(0)) - 1)
        return F.when(~field.isin("", null_text), field).alias(name)

    return fields.select("file_name", "line_no", *map(value, columns))


_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _value_type(v: Column) -> Column:
    return (F.when(v.isNull() | (v == ""), F.lit(None))
            .when(v.rlike(_INT) & (F.length(v) <= 9), F.lit("INTEGER"))
            .when(v.rlike(_INT), F.lit("BIGINT"))
            .when(v.rlike(_DEC), F.lit("DOUBLE"))
            .when(v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull(), F.lit("DATE"))
            .otherwise(F.lit("VARCHAR")))


# Widening order of inferred types; a column takes the widest type of its values.
_TYPE_RANK = {"INTEGER": 1, "BIGINT": 2, "DOUBLE": 3, "DATE": 4, "VARCHAR": 5}


def group_files_by_schema(lines: DataFrame, dialects: DataFrame, loose: bool = True
                          ) -> DataFrame:
    """Per file: format, ordered ``name type`` signature, group key and group size.

    Column names come from the header line (or positions), types from the
    values: a column is INTEGER, BIGINT, DOUBLE, DATE or VARCHAR, and mixing
    numbers or dates with anything else makes it VARCHAR.  ``loose`` merges INTEGER and BIGINT.
    Files with equal format and signature can be unioned.
    """
    d = bounded_broadcast(dialects.select("file_name", "delimiter", "has_header"),
                          max_rows=MAX_FILES_BROADCAST)
    tokens = lines.where(F.col("line") != "").join(d, "file_name")
    split = None
    for delim in DELIMITERS:
        f = fields_of(F.col("line"), delim)
        split = F.when(F.col("delimiter") == delim, f) if split is None else \
            split.when(F.col("delimiter") == delim, f)
    split = split.otherwise(F.array(F.col("line")))
    cells = tokens.select("file_name", "line_no", "has_header",
                          F.posexplode(split).alias("pos", "value"))
    is_header = F.col("has_header") & (F.col("line_no") == 1)
    names = cells.where(is_header).select("file_name", "pos", F.col("value").alias("name"))
    ranks = F.create_map(*[x for k, v in _TYPE_RANK.items() for x in (F.lit(k), F.lit(v))])
    types = (cells.where(~is_header)
             .select("file_name", "pos", F.element_at(ranks, _value_type(F.col("value")))
                     .alias("rank"))
             .groupBy("file_name", "pos").agg(
                 F.when((F.min("rank") < _TYPE_RANK["DATE"]) & (F.max("rank") == _TYPE_RANK["DATE"]),
                        _TYPE_RANK["VARCHAR"]).otherwise(F.max("rank")).alias("rank")))
    unrank = F.create_map(*[x for k, v in _TYPE_RANK.items() for x in (F.lit(v), F.lit(k))])
    col_type = F.coalesce(F.element_at(unrank, F.col("rank")), F.lit("VARCHAR"))
    if loose:
        col_type = F.when(col_type == "INTEGER", F.lit("BIGINT")).otherwise(col_type)
    cols = types.join(names, ["file_name", "pos"], "full").select(
        "file_name", "pos",
        F.concat_ws(" ", F.coalesce("name", F.concat(F.lit("column"), F.col("pos").cast("string"))),
                    col_type).alias("col"))
    signature = cols.groupBy("file_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "col"))),
                    lambda s: s["col"]).alias("columns"))
    fmt = F.lower(F.regexp_extract(F.col("file_name"), r"\.([A-Za-z0-9]+)$", 1))
    out = signature.withColumn("format", fmt).withColumn(
        "schema_group", F.xxhash64("format", "columns"))
    sizes = out.groupBy("schema_group").agg(F.count(F.lit(1)).alias("group_size"))
    return out.join(sizes, "schema_group").select("file_name", "format", "columns",
                                                  "schema_group", "group_size")
