"""Pivot queries: long form, subtotals, cross totals, crosstabs, grids and pages.

An axis is a list of ``Item``s.  The subtotal rule: an axis contributes its full
item list and, for every item flagged for totals, the prefix *before* that item.
A query's grouping sets are the product of its two axes' sets, computed in one
pass (``groupingSets`` plans one ``Expand`` and a partial/final aggregate).

A totals mask has one bit per flagged item, the first flagged item being the
most significant, set when that item is rolled up.  It tells a subtotal from a
real NULL member and travels with every sort key, join key and column name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.operators.clean import NULL_SYMBOL
from civicstar.operators.lookups import bounded_broadcast
from civicstar.operators.measures import null_safe_join, value_counts
from civicstar.operators.medians import median_and_mad, medians_of_counts
from civicstar.session import new_work_dir

# Most column tuples that are broadcast to the row tuples of a dense grid.
MAX_PIVOT_COLUMNS = 10_000


@dataclass(frozen=True)
class Item:
    """An axis item: output name, optional derived expression, totals flag."""

    name: str
    expr: Column | None = None
    totals: bool = False

    def column(self) -> Column:
        return (self.expr if self.expr is not None else F.col(self.name)).alias(self.name)


def _items(items: Sequence[Item | str]) -> list[Item]:
    return [i if isinstance(i, Item) else Item(i) for i in items]


def axis_sets(items: Sequence[Item | str]) -> list[list[str]]:
    """Grouping sets of one axis: the full list and each flagged item's prefix."""
    items = _items(items)
    sets: list[list[str]] = []
    for i, item in enumerate(items):
        if item.totals:
            prefix = [x.name for x in items[:i]]
            if prefix not in sets:
                sets.append(prefix)
    full = [x.name for x in items]
    if full not in sets:
        sets.append(full)
    return sets


def grouping_sets(rows: Sequence[Item | str], columns: Sequence[Item | str] = ()) -> list[list[str]]:
    """Product of the row axis sets and the column axis sets."""
    out = []
    for r in axis_sets(rows):
        for c in axis_sets(columns):
            s = r + [x for x in c if x not in r]
            if s not in out:
                out.append(s)
    return out


def mask(items: Sequence[Item | str]) -> Column:
    """Totals mask of an axis from the per-item grouping bits ``__g_<name>``."""
    flagged = [i for i in _items(items) if i.totals]
    k = len(flagged)
    expr = F.lit(0)
    for j, item in enumerate(flagged):
        expr = expr + F.col(f"__g_{item.name}").cast("int") * F.lit(1 << (k - 1 - j))
    return expr.cast("int")


def aggregate_sets(df: DataFrame, rows: Sequence[Item | str], columns: Sequence[Item | str],
                   measures: Sequence[Column]) -> DataFrame:
    """Aggregate every grouping set of the pivot in one pass.

    The result has the item columns (NULL where rolled up), one grouping bit
    ``__g_<name>`` per item and the measures.
    """
    rows, columns = _items(rows), _items(columns)
    names = [i.name for i in rows] + [i.name for i in columns if i.name not in
                                      [r.name for r in rows]]
    if not names:
        return df.agg(*measures)
    sets = grouping_sets(rows, columns)
    if len(sets) == 1:
        out = df.groupBy(*names).agg(*measures)
        return out.select(*names, *[F.lit(0).cast("byte").alias(f"__g_{n}") for n in names],
                          *[c for c in out.columns if c not in names])
    return df.groupingSets(sets, *names).agg(
        *[F.grouping(n).alias(f"__g_{n}") for n in names], *measures)


def totals_order(rows: Sequence[Item | str], position: str = "AFTER") -> list[Column]:
    """Sort keys keeping each total just after (or before) its members.

    Values sort ascending with NULLs first; each flagged item's grouping bit
    comes ahead of its value.
    """
    keys: list[Column] = []
    for item in _items(rows):
        if item.totals:
            g = F.col(f"__g_{item.name}")
            keys.append(g.asc() if position.upper() == "AFTER" else g.desc())
        keys.append(F.col(item.name).asc_nulls_first())
    return keys


def pivot_long(df: DataFrame, rows: Sequence[Item | str], columns: Sequence[Item | str],
               measures: Sequence[Column], filters: Column | None = None,
               sort: bool = True) -> DataFrame:
    """One row per observed combination of row and column items, with every measure."""
    rows, columns = _items(rows), _items(columns)
    items = rows + [c for c in columns if c.name not in [r.name for r in rows]]
    base = df.where(filters) if filters is not None else df
    base = base.withColumns({i.name: i.expr for i in items if i.expr is not None})
    names = [i.name for i in items]
    if not names:
        return base.agg(*measures)
    out = base.groupBy(*names).agg(*measures)
    if sort:
        out = out.orderBy(*[F.col(n).asc_nulls_first() for n in names])
    return out


def pivot_totals(df: DataFrame, rows: Sequence[Item | str], columns: Sequence[Item | str],
                 measures: Sequence[Column], filters: Column | None = None,
                 position: str = "AFTER", mask_names: tuple[str, str] | None = None,
                 sort: bool = True) -> DataFrame:
    """Pivot with subtotals and cross totals, masks and total placement.

    ``mask_names`` = (row mask, column mask) column names; with None, a single
    ``totals_mask`` over the row axis is returned (the column axis then must
    carry no totals).
    """
    rows, columns = _items(rows), _items(columns)
    base = df.where(filters) if filters is not None else df
    items = rows + [c for c in columns if c.name not in [r.name for r in rows]]
    base = base.withColumns({i.name: i.expr for i in items if i.expr is not None})
    agg = aggregate_sets(base, [Item(i.name, None, i.totals) for i in rows],
                         [Item(i.name, None, i.totals) for i in columns], measures)
    plain_rows = [Item(i.name, None, i.totals) for i in rows]
    plain_cols = [Item(i.name, None, i.totals) for i in columns]
    if mask_names is None:
        agg = agg.withColumn("totals_mask", mask(plain_rows))
        masks = ["totals_mask"]
    else:
        agg = agg.withColumn(mask_names[0], mask(plain_rows)) \
                 .withColumn(mask_names[1], mask(plain_cols))
        masks = list(mask_names)
    if sort:
        agg = agg.orderBy(*totals_order(plain_rows + plain_cols, position))
    names = [i.name for i in items]
    measure_cols = [c for c in agg.columns if c not in names and not c.startswith("__g_")
                    and c not in masks]
    return agg.select(*names, *masks, *measure_cols)


def pivot_wide(long_df: DataFrame, rows: Sequence[str], column: str, value: str,
               values: Sequence[str] | None = None, null_label: str = NULL_SYMBOL,
               sort: bool = True) -> DataFrame:
    """Crosstab of a long result: one output column per distinct ``column`` value.

    Column values come from the data when not given.  A NULL column member is
    named ``null_label`` and comes first, then the values in ascending order.
    """
    long_df = _stored(long_df)
    keyed = long_df.withColumn("__pivot_key", F.coalesce(F.col(column).cast("string"),
                                                         F.lit(null_label)))
    if values is None:
        found = [r[0] for r in long_df.select(column).distinct().collect()]
        values = [null_label] * (None in found) + sorted(str(v) for v in found if v is not None)
    wide = _spread(keyed, rows, ["__pivot_key"], [(v,) for v in values], [value])
    if sort:
        wide = wide.orderBy(*[F.col(r).asc_nulls_first() for r in rows])
    return wide.toDF(*rows, *values)


def _stored(long_df: DataFrame) -> DataFrame:
    """A small aggregated result, written once and read by every later pass."""
    folder = new_work_dir(long_df.sparkSession, "cells")
    long_df.write.parquet(folder)
    return long_df.sparkSession.read.schema(long_df.schema).parquet(folder)


def _spread(cells: DataFrame, rows: Sequence[str], keys: Sequence[str], tuples: Sequence[tuple],
            measures: Sequence[str]) -> DataFrame:
    """One row per row tuple, with each column tuple's measures side by side in the given order.

    Columns are pivoted by position, so that members which differ only in case stay apart.
    """
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in cells.select(*keys).dtypes)
    places = cells.sparkSession.createDataFrame(
        [(*t, i) for i, t in enumerate(tuples)], f"{kinds}, __place int")
    placed = null_safe_join(cells, bounded_broadcast(places, known_rows=len(tuples)), keys)
    wide = placed.groupBy(*rows).pivot("__place", list(range(len(tuples)))).agg(
        *[F.first(m).alias(f"m{j}") for j, m in enumerate(measures)])
    names = [f"{i}_m{j}" if len(measures) > 1 else str(i) for i in range(len(tuples)) for j in range(len(measures))]
    return wide.select(*rows, *[F.col(f"`{name}`") for name in names])


def crosstab(df: DataFrame, rows: Sequence[Item | str], columns: Sequence[Item | str],
             measures: Sequence[Column], total: str = "Total") -> DataFrame:
    """A crosstab with several row items, column items and measures, and labelled totals.

    The source is read once.  Rows carry their items and ``row_mask``, and come in order, each total after
    its members.  A column is named by its members and its measure, joined with '_'.  A NULL member reads
    as the NULL symbol; a rolled-up item reads ``total`` and ends the name; a real member that looks like
    either is quoted.
    """
    rows, columns = _items(rows), _items(columns)
    base = df.withColumns({i.name: i.expr for i in [*rows, *columns] if i.expr is not None})
    rows, columns = ([Item(i.name, None, i.totals) for i in axis] for axis in (rows, columns))
    cells = _stored(aggregate_sets(base, rows, columns, measures))
    bits, names = [[f"__g_{i.name}" for i in axis] for axis in (rows, columns)], [i.name for i in columns]
    shown = [c for c in cells.columns if not c.startswith("__g_") and c not in names + [i.name for i in rows]]
    tuples = [tuple(r) for r in cells.select(*names, *bits[1]).distinct().orderBy(*totals_order(columns)).collect()]

    def caption(members: tuple) -> str:
        parts = []
        for member, rolled_up in zip(members[:len(names)], members[len(names):]):
            if rolled_up:
                return "_".join([*parts, total])
            text = NULL_SYMBOL if member is None else str(member)
            parts.append(f'"{text}"' if member is not None and text in (total, NULL_SYMBOL) else text)
        return "_".join(parts)

    own = [i.name for i in rows]
    wide = _spread(cells, [*own, *bits[0]], [*names, *bits[1]], tuples, shown)
    wide = wide.withColumn("row_mask", mask(rows)).orderBy(*totals_order(rows))
    values = wide.columns[len(own) + len(bits[0]):-1]
    return wide.select(*own, "row_mask", *[F.col(f"`{v}`") for v in values]).toDF(
        *own, "row_mask", *[f"{caption(t)}_{m}" for t in tuples for m in shown])


def measures_on_rows(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     name: str = "measure", value: str = "value",
                     value_type: str = "double") -> DataFrame:
    """Lay measure columns out as rows ``(ids..., measure, value)``."""
    cast = df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), name, value)


def densify_cells(cells: DataFrame, row_items: Sequence[str], column_items: Sequence[str],
                  row_tuples: DataFrame, column_tuples: DataFrame,
                  max_column_tuples: int = MAX_PIVOT_COLUMNS) -> DataFrame:
    """Every (row tuple, column tuple) pair with its cell; empty cells are NULL.

    The output is by definition the full grid, so the column tuples (checked
    against ``max_column_tuples``) are broadcast to the row tuples.  Cells join
    back on NULL-safe keys.
    """
    grid = row_tuples.crossJoin(bounded_broadcast(column_tuples, max_rows=max_column_tuples))
    keys = list(row_items) + list(column_items)
    renamed = cells.select(*[F.col(k).alias(f"__c_{k}") for k in keys],
                           *[c for c in cells.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"__c_{k}"))
        cond = e if cond is None else cond & e
    out = grid.join(renamed, cond, "left")
    return out.drop(*[f"__c_{k}" for k in keys])


def axis_tuples(df: DataFrame, items: Sequence[Item | str], filters: Column | None = None
                ) -> DataFrame:
    """Distinct tuples of one axis (unsorted; sort or page them with ``page``)."""
    items = _items(items)
    base = df.where(filters) if filters is not None else df
    return base.select(*[i.column() for i in items]).distinct()


def page(df: DataFrame, order: Sequence[Column], offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of sorted rows; Spark plans this as a bounded top-k."""
    return df.orderBy(*order).offset(offset).limit(limit) if offset else \
        df.orderBy(*order).limit(limit)


def expand_sets(df: DataFrame, rows: Sequence[Item | str], extra: Sequence[str],
                mask_name: str = "totals_mask") -> DataFrame:
    """One copy of each base row per grouping set of the row axis.

    Rolled-up items become NULL and ``mask_name`` holds the set's totals mask.
    Two-pass measures group this frame, so each subtotal is computed from its
    own base rows.  The copies are generated per row in one scan.
    """
    rows = _items(rows)
    sets = axis_sets(rows)
    flagged = [i for i in rows if i.totals]
    k = len(flagged)
    masks = []
    for s in sets:
        m = 0
        for j, item in enumerate(flagged):
            if item.name not in s:
                m |= 1 << (k - 1 - j)
        masks.append(m)
    base = df.select(*[i.column() for i in rows], *extra)
    exploded = base.withColumn("__set", F.explode(F.array(*[F.lit(j) for j in range(len(sets))])))
    cols = []
    for item in rows:
        keep = [j for j, s in enumerate(sets) if item.name in s]
        cols.append(F.when(F.col("__set").isin(keep), F.col(item.name)).alias(item.name))
    mask_expr = F.element_at(F.array(*[F.lit(m) for m in masks]), F.col("__set") + 1)
    return exploded.select(*cols, mask_expr.cast("int").alias(mask_name), *extra)


def level_counts(df: DataFrame, rows: Sequence[Item | str], value: Column,
                 mask_name: str = "totals_mask") -> DataFrame:
    """``value_counts`` at every subtotal level of the row axis.

    Values are counted at the finest level, and the counts are copied for each
    other level, so no base row is.
    """
    rows = _items(rows)
    names = [i.name for i in rows]
    finest = value_counts(df.select(*[i.column() for i in rows], value.alias("__value")), names, "__value")
    levels = expand_sets(finest, [Item(i.name, None, i.totals) for i in rows], ["value", "__k"], mask_name)
    return levels.groupBy(*names, mask_name, "value").agg(F.sum("__k").alias("__k"))


@dataclass(frozen=True)
class Cell:
    """A measure: output name, input column expression, aggregator name."""

    name: str
    expr: Column
    aggregator: str


# Aggregators computed in one pass, by name.
def _single_pass(aggregator: str, x: Column) -> Column | None:
    from civicstar.operators import measures as A
    table = {
        "count": lambda: A.agg_count(x), "distinct_count": lambda: A.agg_distinct_count(x),
        "sum": lambda: A.agg_sum(x), "avg": lambda: A.agg_avg(x), "min": lambda: A.agg_min(x),
        "max": lambda: A.agg_max(x),
        "stdev": lambda: A.agg_stdev(x),
        "variance": lambda: A.agg_variance(x), "skewness": lambda: A.agg_skewness(x),
        "kurtosis": lambda: A.agg_kurtosis(x), "geomean": lambda: A.agg_geomean(x),
        "list": lambda: A.agg_list(x), "unique_values": lambda: A.agg_unique_values(x),
        "and": lambda: A.agg_and(x), "or": lambda: A.agg_or(x),
        "count_true": lambda: A.agg_count_true(x), "count_false": lambda: A.agg_count_false(x),
    }
    fn = table.get(aggregator)
    return fn() if fn else None


TWO_PASS = ("median", "mad", "mode", "entropy", "histogram")
AGGREGATORS = ("count", "distinct_count", "sum", "avg", "min", "max", "stdev",
               "variance", "skewness", "kurtosis", "geomean", "list",
               "unique_values", "and", "or", "count_true", "count_false") + TWO_PASS


def pivot_report(df: DataFrame, rows: Sequence[Item], columns: Sequence[Item],
                 cells: Sequence[Cell], filters: Column | None = None,
                 position: str = "AFTER") -> DataFrame:
    """A full pivot query: filters, derived items, every aggregator, subtotals.

    Base rows are copied once per grouping set (rolled-up items NULL, set id
    kept), so every measure of every subtotal is computed from its own base
    rows.  One-pass aggregators run in a single aggregate; median, MAD, mode, entropy and
    histogram are computed from per-(group, value) counts, which are taken at the
    finest level and copied for the others, and joined back on NULL-safe keys.  Output: items, ``row_mask``, ``column_mask``, measures.
    """
    from civicstar.operators import measures as A
    rows, columns = list(rows), list(columns)
    items = rows + [c for c in columns if c.name not in [r.name for r in rows]]
    base = df.where(filters) if filters is not None else df
    base = base.select(*[i.column() for i in items],
                       *[c.expr.alias(f"__in{k}") for k, c in enumerate(cells)])
    sets = grouping_sets(rows, columns)
    names = [i.name for i in items]

    def expand(frame: DataFrame, *extra: str) -> DataFrame:
        copies = frame.withColumn("__set", F.explode(F.array(*[F.lit(j) for j in range(len(sets))])))
        return copies.select(
            *[F.when(F.col("__set").isin([j for j, s in enumerate(sets) if n in s]), F.col(n))
              .alias(n) for n in names], "__set", *extra)

    expanded = expand(base, *[f"__in{k}" for k in range(len(cells))])
    keys = names + ["__set"]
    single = [(k, c) for k, c in enumerate(cells) if c.aggregator not in TWO_PASS]
    out = expanded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_single_pass(c.aggregator, F.col(f"__in{k}")).alias(c.name) for k, c in single])
    for k, c in enumerate(cells):
        if c.aggregator not in TWO_PASS:
            continue
        counts = expand(value_counts(base, names, f"__in{k}"), "value", "__k").groupBy(*keys, "value").agg(
            F.sum("__k").alias("__k"))
        if c.aggregator == "median":
            part = medians_of_counts(counts, keys)
        elif c.aggregator == "mad":
            part = median_and_mad(counts, keys)
        elif c.aggregator == "mode":
            part = A.mode_from_counts(counts, keys)
        elif c.aggregator == "entropy":
            part = A.entropy_from_counts(counts, keys)
        else:
            part = A.histogram_from_counts(counts, keys)
        part = part.select(*keys, F.col(c.aggregator).alias(c.name))
        out = A.null_safe_join(out, part, keys, "left")
        if c.aggregator == "entropy":
            out = out.withColumn(c.name, F.coalesce(F.col(c.name), F.lit(0.0)))

    def axis_mask(axis: Sequence[Item]) -> Column:
        flagged = [i for i in axis if i.totals]
        k = len(flagged)
        values = []
        for s in sets:
            m = 0
            for j, item in enumerate(flagged):
                if item.name not in s:
                    m |= 1 << (k - 1 - j)
            values.append(m)
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("__set") + 1).cast("int")

    out = out.withColumn("row_mask", axis_mask(rows)).withColumn("column_mask", axis_mask(columns))
    for i in items:
        out = out.withColumn(f"__g_{i.name}", F.when(
            F.col("__set").isin([j for j, s in enumerate(sets) if i.name in s]), 0).otherwise(1))
    order = totals_order([Item(i.name, None, i.totals) for i in rows + columns
                          if i.name in names], position)
    if order:
        out = out.orderBy(*order)
    return out.select(*names, "row_mask", "column_mask", *[c.name for c in cells])


def total_label(item: str, mask_col: str, bit: int, label: str = "Total") -> Column:
    """The item's display value: ``label`` where the mask bit marks it rolled up,
    the member (NULL shown as the NULL symbol) otherwise."""
    rolled = F.col(mask_col).bitwiseAND(F.lit(bit)) != 0
    return F.when(rolled, F.lit(label)).otherwise(
        F.coalesce(F.col(item).cast("string"), F.lit(NULL_SYMBOL)))


def sort_axis(df: DataFrame, items: Sequence[Item | str], nulls: str = "FIRST",
              descending: Sequence[bool] | None = None) -> DataFrame:
    """Sort on the items' values (not their labels), ascending unless told
    otherwise, NULLs first or last."""
    names = [i.name if isinstance(i, Item) else i for i in items]
    desc = list(descending or [False] * len(names))
    keys = []
    for name, d in zip(names, desc):
        c = F.col(name)
        if nulls.upper() == "FIRST":
            keys.append(c.desc_nulls_first() if d else c.asc_nulls_first())
        else:
            keys.append(c.desc_nulls_last() if d else c.asc_nulls_last())
    return df.orderBy(*keys)


def value_picklist(df: DataFrame, item: Item | str, search: str | None = None,
                   filters: Column | None = None, limit: int = 100,
                   ignore_case: bool = True, wildcards: bool = True) -> DataFrame:
    """Distinct values of one item with their row counts, for a filter picker.

    ``search`` terms are split on ';'; with ``wildcards`` a value matches when it
    contains a term.  Other filters apply first; array items list elements.
    """
    from civicstar.operators.filters import contains_any, filter_like
    item = item if isinstance(item, Item) else Item(item)
    base = df.where(filters) if filters is not None else df
    values = base.select(item.column())
    if isinstance(values.schema[item.name].dataType, T.ArrayType):
        values = values.select(F.explode(item.name).alias(item.name))
    if search:
        terms = [t for t in search.split(";") if t]
        cond = contains_any(item.name, terms, ignore_case) if wildcards else \
            filter_like(item.name, terms, ignore_case)
        values = values.where(cond)
    counted = values.groupBy(item.name).agg(F.count(F.lit(1)).alias("row_count"))
    return page(counted, [F.col(item.name).asc_nulls_first()], limit=limit)
