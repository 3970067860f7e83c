"""Measures and pivots over the raw contribution tables.

Every job takes ``(spark, tables_dir)`` and reads whole tables; amounts are
parsed as the facts parse them (decimal(10,2), bad or missing amounts 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators import measures as A
from civicstar.operators import pivot as V
from civicstar.operators.clean import NULL_SYMBOL, display_text, grouped_number, parse_amount
from civicstar.operators.filters import filter_in, filter_not_in
from civicstar.operators.medians import median_and_mad
from civicstar.tables import read_table

CYCLE = "source_file_year"


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual receipts with the parsed ``amount`` column added."""
    raw = read_table(spark, tables_dir, "individual_contribution")
    return raw.withColumn("amount", parse_amount("transaction_amt"))


# ------------------------------------------------------------------ measures

def basic_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: rows, non-NULL states, distinct committees, amount sum/avg/min/max
    and the earliest and latest raw date text."""
    r = receipts(spark, tables_dir)
    return r.groupBy(CYCLE).agg(
        A.agg_count().alias("row_count"), A.agg_count("state").alias("state_count"),
        A.agg_distinct_count("cmte_id").alias("committee_count"),
        A.agg_sum("amount").cast("decimal(20,2)").alias("amount_sum"),
        A.agg_avg("amount").alias("amount_avg"),
        A.agg_min("amount").alias("amount_min"), A.agg_max("amount").alias("amount_max"),
        A.agg_min("transaction_dt").alias("date_min"),
        A.agg_max("transaction_dt").alias("date_max"))


def moment_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: sample stdev, variance, skewness, excess kurtosis of amounts and
    the geometric mean of the positive amounts."""
    r = receipts(spark, tables_dir)
    return r.groupBy(CYCLE).agg(
        A.agg_stdev("amount").alias("amount_stdev"),
        A.agg_variance("amount").alias("amount_variance"),
        A.agg_skewness("amount").alias("amount_skewness"),
        A.agg_kurtosis("amount").alias("amount_kurtosis"),
        A.agg_positive_geomean("amount").alias("positive_geomean"))


def frequency_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: entropy of entity types and a histogram of entity type -> rows."""
    r = read_table(spark, tables_dir, "individual_contribution")
    cycles = r.select(CYCLE).distinct()
    counts = A.value_counts(r, [CYCLE], "entity_tp")
    ent = A.entropy_from_counts(counts, [CYCLE])
    hist = A.histogram_from_counts(counts, [CYCLE])
    out = cycles.join(ent, CYCLE, "left").join(hist, CYCLE, "left")
    return out.select(CYCLE, F.coalesce("entropy", F.lit(0.0)).alias("entity_entropy"),
                      F.coalesce("histogram", F.create_map().cast("map<string,bigint>"))
                      .alias("entity_histogram"))


def collected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committee id: every party code of its rows (NULLs kept) and the sorted
    distinct codes with NULL once, last."""
    cm = read_table(spark, tables_dir, "committee")
    return cm.groupBy("cmte_id").agg(
        A.agg_list("cmte_pty_affiliation").alias("party_list"),
        A.agg_unique_values("cmte_pty_affiliation").alias("party_unique"))


def boolean_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle, on the flag entity_tp = 'IND': all, any, true and false counts."""
    r = read_table(spark, tables_dir, "individual_contribution")
    flag = F.col("entity_tp") == F.lit("IND")
    return r.groupBy(CYCLE).agg(
        A.agg_and(flag).alias("all_individual"), A.agg_or(flag).alias("any_individual"),
        A.agg_count_true(flag).alias("true_count"),
        A.agg_count_false(flag).alias("false_count"))


def distribution_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity type: exact median and MAD of amounts, most frequent state."""
    r = receipts(spark, tables_dir)
    groups = r.select("entity_tp").distinct()
    mm = median_and_mad(A.value_counts(r, ["entity_tp"], "amount"), ["entity_tp"])
    mode = A.mode_from_counts(A.value_counts(r, ["entity_tp"], "state"), ["entity_tp"])
    out = A.null_safe_join(groups, mm, ["entity_tp"], "left")
    out = A.null_safe_join(out, mode, ["entity_tp"], "left")
    return out.select("entity_tp", F.col("median").alias("amount_median"),
                      F.col("mad").alias("amount_mad"), F.col("mode").alias("state_mode"))


def measures_under_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, MAD and state entropy at every level of the (cycle*, state*) pivot,
    each computed from the base rows of its group, never from smaller groups."""
    r = receipts(spark, tables_dir)
    items = [V.Item(CYCLE, totals=True), V.Item("state", totals=True)]
    keys = [CYCLE, "state", "totals_mask"]
    mm = median_and_mad(V.level_counts(r, items, F.col("amount")), keys)
    ent = A.entropy_from_counts(V.level_counts(r, items, F.col("state")), keys)
    out = A.null_safe_join(mm, ent, keys, "left")
    return out.select(CYCLE, "state", "totals_mask", F.col("median").alias("amount_median"),
                      F.col("mad").alias("amount_mad"),
                      F.coalesce("entropy", F.lit(0.0)).alias("state_entropy"))


# ------------------------------------------------------------------ pivots

def _receipt_measures() -> list:
    return [A.agg_count().alias("row_count"),
            A.agg_sum("amount").cast("decimal(20,2)").alias("amount_sum"),
            A.agg_avg("amount").alias("amount_avg")]


def pivot_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual receipts (entity type IND) by state and cycle, sorted, NULLs first."""
    r = receipts(spark, tables_dir)
    return V.pivot_long(r, ["state", CYCLE], [], _receipt_measures(),
                        filters=filter_in("entity_tp", ["IND"]))


def slice_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pivot_long`` re-run without the state member 'CA'; NULL states stay."""
    r = receipts(spark, tables_dir)
    cond = filter_in("entity_tp", ["IND"]) & filter_not_in("state", ["CA"])
    return V.pivot_long(r, ["state", CYCLE], [], _receipt_measures(), filters=cond)


def pivot_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle and state rows, both with totals; totals after their members."""
    r = receipts(spark, tables_dir)
    return V.pivot_totals(r, [V.Item(CYCLE, totals=True), V.Item("state", totals=True)], [],
                          [A.agg_count().alias("row_count"),
                           A.agg_sum("amount").cast("decimal(20,2)").alias("amount_sum")])


def pivot_cross_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity type down, amendment indicator across, row/column/corner totals."""
    r = receipts(spark, tables_dir)
    return V.pivot_totals(r, [V.Item("entity_tp", totals=True)],
                          [V.Item("amndt_ind", totals=True)],
                          [A.agg_count().alias("row_count"),
                           A.agg_sum("amount").cast("decimal(20,2)").alias("amount_sum")],
                          mask_names=("row_mask", "column_mask"))


def _state_cycle_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = receipts(spark, tables_dir)
    return V.pivot_long(r, ["state", CYCLE], [],
                        [A.agg_sum("amount").cast("decimal(20,2)").alias("amount_sum")],
                        sort=False)


def pivot_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosstab: states down (NULL first), one summed-amount column per cycle."""
    return V.pivot_wide(_state_cycle_sums(spark, tables_dir), ["state"], CYCLE, "amount_sum")


def crosstab_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States down, cycles and entity types across: receipts and amounts, with a total for each cycle, a
    grand total, and a last row over all states."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    wide = V.crosstab(receipts(exact, tables_dir), [V.Item("state", totals=True)],
                      [V.Item(CYCLE, totals=True), V.Item("entity_tp", totals=True)],
                      [A.agg_count().alias("receipts"), A.agg_sum("amount").cast("decimal(20,2)").alias("amount")])
    is_total = F.col("row_mask") == 1
    return wide.select(F.when(is_total, "Total").otherwise(F.col("state")).alias("state"), is_total.alias("is_total"),
                       *[F.col(f"`{c}`") for c in wide.columns[2:]])


def pivot_flip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosstab transposed: cycles down, one column per observed state value,
    the NULL state named by the NULL symbol and placed first.

    Columns may differ in case only, so the result belongs to a session that tells
    them apart; it can be written from there as it is."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return V.pivot_wide(_state_cycle_sums(exact, tables_dir), [CYCLE], "state", "amount_sum",
                        null_label=NULL_SYMBOL)


def measures_on_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cycle, one row per measure: row_count, amount_sum, amount_avg."""
    r = receipts(spark, tables_dir)
    per_cycle = r.groupBy(CYCLE).agg(*_receipt_measures())
    rows = V.measures_on_rows(per_cycle, [CYCLE], ["row_count", "amount_sum", "amount_avg"])
    order = (F.when(F.col("measure") == "row_count", 0)
             .when(F.col("measure") == "amount_sum", 1).otherwise(2))
    return rows.orderBy(F.col(CYCLE).asc_nulls_first(), order)


def densify_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full entity-type x cycle grid; empty cells have NULL count and sum."""
    r = receipts(spark, tables_dir)
    cells = r.groupBy("entity_tp", CYCLE).agg(
        A.agg_count().alias("row_count"),
        A.agg_sum("amount").cast("decimal(20,2)").alias("amount_sum"))
    row_tuples = V.axis_tuples(r, ["entity_tp"])
    col_tuples = V.axis_tuples(r, [CYCLE])
    return V.densify_cells(cells, ["entity_tp"], [CYCLE], row_tuples, col_tuples) \
        .select("entity_tp", CYCLE, "row_count", "amount_sum")


def axis_tuples_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct (state, entity type) tuples 101-200, with the tuple count."""
    r = read_table(spark, tables_dir, "individual_contribution")
    tuples = V.axis_tuples(r, ["state", "entity_tp"])
    counted = tuples.crossJoin(F.broadcast(tuples.agg(F.count(F.lit(1)).alias("tuple_count"))))
    return V.page(counted, [F.col("state").asc_nulls_first(),
                            F.col("entity_tp").asc_nulls_first()], offset=100, limit=100)


def format_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pivot_long`` rendered as display labels."""
    long = pivot_long(spark, tables_dir)
    return long.select(display_text("state").alias("state_label"),
                       display_text(CYCLE).alias("cycle_label"),
                       grouped_number("row_count", 0).alias("count_label"),
                       grouped_number("amount_sum", 2).alias("amount_label"),
                       grouped_number("amount_avg", 2).alias("avg_label"))


def value_picklist(spark: SparkSession, tables_dir: str, search: str = "retired;engineer",
                   limit: int = 100) -> DataFrame:
    """Distinct occupations containing any search term (case ignored), with row
    counts, first ``limit`` values ascending."""
    r = read_table(spark, tables_dir, "individual_contribution")
    return V.value_picklist(r, "occupation", search, limit=limit)


def committee_party_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committee contributions by committee party and contributor state, with a
    subtotal per party after its states: the model's flagship question."""
    from civicstar.plans.model_jobs import Star
    view = Star(spark, tables_dir).contribution_view()
    out = V.pivot_totals(view, [V.Item("receiving_committee_party"),
                                V.Item("contributor_state_code", totals=True)], [],
                         [F.sum("transaction_amount").cast("decimal(20,2)").alias("total")])
    return out


# ------------------------------------------------------------------ monitoring

def data_test_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: how many declared data tests ran and how many found violations."""
    from civicstar.plans.model_jobs import run_data_tests
    report = run_data_tests(spark, tables_dir)
    return report.groupBy("model").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(F.col("failures") > 0).alias("failed"),
        F.sum("failures").cast("bigint").alias("violations"))


def committee_receipts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual receipts per receiving committee and transaction month
    ('yyyy-MM' of the parsed date; NULL when the date is missing or invalid).

    The fact is summed by (committee id, month) before the committee labels
    are joined, so a committee holding a large share of receipts only adds
    partial sums to the shuffle.
    """
    from civicstar.plans.model_jobs import Star
    star = Star(spark, tables_dir)
    fact = star.individual_contribution_rows
    pre = fact.groupBy("committee_id", F.date_format("transaction_date", "yyyy-MM")
                       .alias("transaction_month")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("transaction_amount").alias("__amount"))
    cmte = star.dim_committee.select(F.col("id").alias("committee_id"),
                                     F.col("cmte_id").alias("committee_registry_id"),
                                     "committee_name")
    from civicstar.operators.lookups import bounded_broadcast
    out = pre.join(bounded_broadcast(cmte, known_rows=star.committee_rows), "committee_id")
    return out.groupBy("committee_registry_id", "committee_name", "transaction_month").agg(
        F.sum("__n").cast("bigint").alias("receipts"),
        F.sum("__amount").cast("decimal(20,2)").alias("total"))


def late_report_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: receipts, receipts dated before the cycle's two years began
    (late reports), and their share; rows without a valid date are not late."""
    from civicstar.operators.clean import parse_date
    r = read_table(spark, tables_dir, "individual_contribution")
    year = F.year(parse_date("transaction_dt"))
    late = year < F.col(CYCLE).try_cast("int") - 1
    out = r.groupBy(CYCLE).agg(F.count(F.lit(1)).alias("receipts"),
                               F.count_if(late).alias("late_receipts"))
    return out.withColumn("late_share", F.col("late_receipts") / F.col("receipts"))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids (sub_id) occurring more than once within a cycle, with the
    number of rows and of distinct source lines holding them."""
    r = read_table(spark, tables_dir, "individual_contribution")
    out = r.where(F.col("sub_id").isNotNull()).groupBy(CYCLE, "sub_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file_name", "source_file_row_number").alias("source_lines"))
    return out.where(F.col("rows") > 1)


def donor_state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual receipts per cycle from contributor state to the receiving
    committee's state: an origin-destination pivot over the individual fact.

    The fact is summed by (cycle, contributor state id, committee id) first;
    committee states and state codes are then joined to those partial sums.
    """
    from civicstar.operators.lookups import bounded_broadcast
    from civicstar.plans.model_jobs import Star
    star = Star(spark, tables_dir)
    pre = star.individual_contribution_rows.groupBy(
        "source_file_year", "state_id", "committee_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("transaction_amount").alias("__amount"))
    cmte = bounded_broadcast(star.dim_committee.select(
        F.col("id").alias("committee_id"), F.col("state_id").alias("committee_state_id")),
        known_rows=star.committee_rows)
    codes = star.codes
    states = codes.get("state")
    origin = F.broadcast(states.select(F.col("id").alias("state_id"),
                                       F.col("code").alias("contributor_state_code")))
    destination = F.broadcast(states.select(F.col("id").alias("committee_state_id"),
                                            F.col("code").alias("committee_state_code")))
    out = pre.join(cmte, "committee_id").join(origin, "state_id") \
        .join(destination, "committee_state_id")
    return out.groupBy("source_file_year", "contributor_state_code", "committee_state_code").agg(
        F.sum("__n").cast("bigint").alias("receipts"),
        F.sum("__amount").cast("decimal(20,2)").alias("total"))
