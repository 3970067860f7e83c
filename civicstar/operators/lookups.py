"""Dimension lookups: code keys, cycle-versioned keys, roles and star joins.

Code dimensions are small by construction (a code list), but every broadcast
here is still behind a row-count check.  A side above the bound is joined with
a shuffle, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast to every task.  A code list has at most a
# few hundred rows; a cycle-versioned dimension of the full history has a few
# hundred thousand, still cheap to ship.  Above this, joins shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    ``known_rows`` skips the count when the caller already knows it.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def lookup_key(df: DataFrame, dim: DataFrame, code_col: str, key_col: str,
               dim_code: str = "code", dim_id: str = "id", default: int = 1,
               dim_rows: int | None = None) -> DataFrame:
    """Replace a code with its dimension id; NULL or unmatched codes get ``default``.

    Matching is exact and case-sensitive on the raw text.
    """
    side = dim.select(F.col(dim_code).alias(f"__{key_col}_code"),
                      F.col(dim_id).alias(f"__{key_col}_id"))
    side = bounded_broadcast(side, known_rows=dim_rows)
    joined = df.join(side, F.col(code_col) == F.col(f"__{key_col}_code"), "left")
    return (joined.withColumn(key_col, F.coalesce(F.col(f"__{key_col}_id"), F.lit(default))
                              .cast("bigint"))
            .drop(f"__{key_col}_code", f"__{key_col}_id"))


def lookup_roles(df: DataFrame, dim: DataFrame, roles: dict[str, str],
                 dim_rows: int | None = None) -> DataFrame:
    """One dimension in several roles: ``roles`` maps key column -> code column."""
    for key_col, code_col in roles.items():
        df = lookup_key(df, dim, code_col, key_col, dim_rows=dim_rows)
    return df


def lookup_versioned_key(df: DataFrame, dim: DataFrame, key: str, cycle: str,
                         key_col: str, dim_key: str | None = None,
                         dim_cycle: str = "source_file_year", dim_id: str = "id",
                         default: int = 1, dim_rows: int | None = None) -> DataFrame:
    """Match natural key and cycle; a NULL cycle equals ''; never another cycle.

    A NULL key never matches.  A (key, cycle) pair held twice in the dimension
    matches twice, as a plain equi-join does.
    """
    dim_key = dim_key or key
    k, c, i = f"__{key_col}_k", f"__{key_col}_c", f"__{key_col}_i"
    side = dim.select(F.col(dim_key).alias(k), F.coalesce(F.col(dim_cycle), F.lit("")).alias(c),
                      F.col(dim_id).alias(i))
    side = bounded_broadcast(side, known_rows=dim_rows)
    cond = (F.col(key) == F.col(k)) & (F.coalesce(F.col(cycle), F.lit("")) == F.col(c))
    joined = df.join(side, cond, "left")
    return (joined.withColumn(key_col, F.coalesce(F.col(i), F.lit(default)).cast("bigint"))
            .drop(k, c, i))


def star_join(fact: DataFrame, dims: Iterable[tuple[DataFrame, Column | str, str]],
              ) -> DataFrame:
    """Chain joins of ``fact`` to dimensions: ``(dim, condition, how)`` triples.

    Each dimension should already be aliased and, if small, broadcast.
    """
    out = fact
    for dim, cond, how in dims:
        out = out.join(dim, cond, how)
    return out


def outrigger_join(df: DataFrame, chain: Sequence[tuple[DataFrame, Column | str]]) -> DataFrame:
    """Optional dimension-to-dimension chain, each hop a left join."""
    out = df
    for dim, cond in chain:
        out = out.join(dim, cond, "left")
    return out


# Rows with one key that a single task may hold in ``join_spread``.
HOT_KEY_ROWS = 1_000_000


def join_spread(df: DataFrame, side: DataFrame, key: str, how: str = "left",
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join ``side``, which has one row per key, where a few keys may hold most rows of ``df``.

    Rows of a key with more than ``hot_rows`` rows stay where they are, and its row of ``side`` is
    broadcast; there are at most ``rows / hot_rows`` such keys.  All other rows are shuffled.
    """
    hot = F.broadcast(df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                      .where(F.col("__n") > hot_rows).select(key))
    return (df.join(hot, key, "left_anti").join(side, key, how)
            .unionByName(df.join(hot, key, "left_semi")
                         .join(F.broadcast(side.join(hot, key, "left_semi")), key, how)))
