"""Jobs over raw receipts: amendments, halfway dates, candidate funding, committee history, load audits.

They answer what the star schema leaves open, and read the raw tables, whose ids are text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.operators.clean import parse_amount, parse_date
from civicstar.operators.lookups import bounded_broadcast
from civicstar.operators.measures import null_safe_join
from civicstar.operators.medians import middle_date, middle_values
from civicstar.plans.people_jobs import PLACE, receipts_feed
from civicstar.tables import FEEDS, read_table

CYCLE = "source_file_year"
#: Line numbers of one file that a task looks through together.
AUDIT_LINES = 1_000_000
HISTORY_COLUMNS = ("cmte_nm", "tres_nm", "cmte_dsgn", "cmte_tp", "cmte_pty_affiliation", "cand_id")


def chain_amendments(receipts: DataFrame) -> DataFrame:
    """Each receipt with its place in the chain of filings that report it.

    A chain has one committee, cycle, report type and transaction id.  Filings are in the order of their
    numbers, and those without a number come first.  The last row of a chain is ``kept``.  A receipt
    without a transaction id is a chain of its own, so these don't pile up in one task.
    """
    place = F.struct(*PLACE)
    alone = F.when(F.coalesce("tran_id", F.lit("")) == "", place)
    chain = Window.partitionBy("cmte_id", CYCLE, "rpt_tp", "tran_id", "alone")
    # Numbers of any length compare by length and then as text once leading zeros are gone.
    number = F.when(F.col("file_num").rlike("^[0-9]+$"), F.regexp_replace("file_num", "^0+", ""))
    filed = chain.orderBy(F.length(number).asc_nulls_first(), number.asc_nulls_first(), *PLACE)
    return (receipts.withColumns({"alone": alone, "amount": parse_amount("transaction_amt")})
            .withColumns({"position": F.row_number().over(filed).cast("long"),
                          "versions": F.count(F.lit(1)).over(chain),
                          "change": (F.col("amount") - F.lag("amount").over(filed)).cast("decimal(12,2)")})
            .withColumn("kept", F.col("position") == F.col("versions")))


def amendment_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every receipt of both feeds with its place among the filings that report it."""
    feed = receipts_feed(spark, tables_dir, CYCLE, "cmte_id", "rpt_tp", "tran_id", "file_num", "amndt_ind",
                         "transaction_amt")
    return chain_amendments(feed).select(
        *PLACE, CYCLE, "cmte_id", "rpt_tp", "tran_id", "file_num", "amndt_ind", "position", "versions", "kept",
        "amount", "change")


def net_receipts_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per committee and cycle with amended receipts counted once, beside the totals as filed."""
    kept = F.col("kept")
    sums = amendment_chains(spark, tables_dir).groupBy(CYCLE, "cmte_id").agg(
        F.count(F.lit(1)).alias("filed_receipts"), F.sum("amount").cast("decimal(20,2)").alias("filed_total"),
        F.count_if(kept).alias("net_receipts"),
        F.sum(F.when(kept, F.col("amount"))).cast("decimal(20,2)").alias("net_total"),
        F.count_if(kept & (F.col("versions") > 1)).alias("amended_receipts"))
    names = latest_rows(read_table(spark, tables_dir, "committee"), "cmte_id").select(
        CYCLE, "cmte_id", F.col("cmte_nm").alias("committee_name"))
    return sums.join(bounded_broadcast(names), [CYCLE, "cmte_id"], "left").select(
        CYCLE, "cmte_id", "committee_name", "filed_receipts", "filed_total", "net_receipts", "net_total",
        "amended_receipts")


def latest_rows(table: DataFrame, key: str) -> DataFrame:
    """Of the rows with one ``key`` and cycle, the last by file and line; rows without a key are left out."""
    row = F.struct(*[c for c in table.columns if c not in (key, CYCLE)])
    return (table.where(F.col(key).isNotNull()).groupBy(key, CYCLE)
            .agg(F.max_by(row, F.struct(*PLACE[1:])).alias("row")).select(key, CYCLE, "row.*"))


def receipt_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committee and cycle the date by which half the receipts had come in, and the median zip code."""
    keys = ["cmte_id", CYCLE]
    receipts = read_table(spark, tables_dir, "individual_contribution").select(
        *keys, "zip_code", parse_date("transaction_dt").alias("day"))
    days = middle_values(receipts, keys, "day").select(
        *keys, F.col("values").alias("dated"), middle_date().alias("median_date"))
    zips = middle_values(receipts, keys, "zip_code").select(*keys, F.col("low").alias("median_zip_code"))
    found = null_safe_join(receipts.select(*keys).distinct(), days, keys, "left")
    return null_safe_join(found, zips, keys, "left").select(
        *keys, F.coalesce("dated", F.lit(0)).cast("long").alias("dated"), "median_date", "median_zip_code")


def committee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a committee's name, treasurer, designation, type, party or candidate stayed the same.

    A period ends where the value changes or the committee misses a cycle.
    """
    committees = read_table(spark, tables_dir, "committee")
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.trim(c).alias("value")) for c in HISTORY_COLUMNS])
    rows = (latest_rows(committees.select("cmte_id", CYCLE, *PLACE[1:], *HISTORY_COLUMNS), "cmte_id")
            .select("cmte_id", CYCLE, F.inline(values)))
    past = Window.partitionBy("cmte_id", "attribute").orderBy(CYCLE)
    earlier = F.lag("value").over(past)
    goes_on = (F.col("value").eqNullSafe(earlier)
               & (F.lag(CYCLE).over(past).cast("int") + 2 == F.col(CYCLE).cast("int")))
    marked = (rows.withColumns({"earlier": earlier, "begins": ~F.coalesce(goes_on, F.lit(False))})
              .withColumn("period", F.sum(F.col("begins").cast("int")).over(past)))
    latest = committees.agg(F.max(CYCLE).alias("latest"))
    return (marked.groupBy("cmte_id", "attribute", "period").agg(
        F.min(CYCLE).alias("valid_from"), F.max(CYCLE).alias("valid_to"), F.min("value").alias("value"),
        F.min_by("earlier", CYCLE).alias("previous_value")).crossJoin(F.broadcast(latest))
        .select("cmte_id", "attribute", "valid_from", "valid_to", "value", "previous_value",
                (F.col("valid_to") == F.col("latest")).alias("is_current")))


def audit_lines(lines: DataFrame, chunk_lines: int = AUDIT_LINES) -> DataFrame:
    """Rows, distinct lines, missing lines and the longest gap of each loaded file.

    ``lines`` has ``table_name`` and the lineage columns.  A large file is looked through in chunks of
    ``chunk_lines`` numbers by different tasks; gaps that reach over chunks are found between their ends.
    """
    file = ["table_name", "source_file_name", CYCLE]
    chunk = Window.partitionBy(*file, "chunk").orderBy("line")
    seen = (lines.select(*file, F.col("source_file_row_number").alias("line"), "ingest_timestamp",
                         F.floor(F.col("source_file_row_number") / chunk_lines).alias("chunk"))
            .repartition(*file, "chunk").groupBy(*file, "chunk", "line")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("ingest_timestamp").alias("loaded"))
            .withColumn("gap", F.col("line") - F.lag("line").over(chunk) - 1))
    chunks = seen.groupBy(*file, "chunk").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("lines"), F.max("loaded").alias("loaded"),
        F.max("gap").alias("gap"), F.min("line").alias("first"), F.max("line").alias("last"))
    ended = F.coalesce(F.lag("last").over(Window.partitionBy(*file).orderBy("chunk")), F.lit(0))
    found = chunks.withColumn("between", F.col("first") - ended - 1).groupBy(*file).agg(
        F.sum("rows").alias("row_count"), F.sum("lines").alias("line_count"), F.max("last").alias("last"),
        F.max(F.greatest("gap", "between")).alias("longest_gap"), F.to_date(F.max("loaded")).alias("load_date"))
    repeated, missing = F.col("row_count") - F.col("line_count"), F.col("last") - F.col("line_count")
    return found.select(
        *file, "row_count", "line_count", repeated.alias("repeated_rows"), missing.alias("missing_lines"),
        "longest_gap", "load_date",
        F.when(repeated > 0, "repeated").when(missing > 0, "gaps").otherwise("ok").alias("status"))


def audit_raw_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and repeated lines of every file loaded into the five raw tables."""
    lineage = ["source_file_name", "source_file_row_number", CYCLE, "ingest_timestamp"]
    tables = [read_table(spark, tables_dir, feed.table).select(F.lit(feed.table).alias("table_name"), *lineage)
              for feed in FEEDS]
    return audit_lines(reduce(DataFrame.unionByName, tables))


def candidate_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate and cycle what individuals gave to the candidate's own committees, and what other
    committees gave, or spent for or against.

    Own committees are those linked as principal or authorised.  A committee of several candidates counts
    for each, so receipts are summed per committee before links multiply them.
    """
    keys = ["cand_id", CYCLE]
    candidates, links, individual, committee = (read_table(spark, tables_dir, name) for name in (
        "candidate", "candidate_committee", "individual_contribution", "committee_contribution"))
    receipts = individual.where("cmte_id is not null").groupBy("cmte_id", CYCLE).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum(parse_amount("transaction_amt")).alias("total"))
    own = links.where("cmte_id is not null and cmte_dsgn in ('P', 'A')").select(*keys, "cmte_id").distinct()
    given = own.join(receipts, ["cmte_id", CYCLE], "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("committees"), F.sum("receipts").alias("individual_receipts"),
        F.sum("total").alias("individual_total"))
    kind = (F.when(F.col("transaction_tp").isin("24A", "24N"), "opposing")
            .when(F.col("transaction_tp").isin("24E", "24F"), "supporting").otherwise("committee"))
    sides = ("committee", "supporting", "opposing")
    amount = parse_amount("transaction_amt")
    spent = committee.groupBy(*keys).agg(*[F.sum(F.when(kind == side, amount)).alias(f"{side}_total")
                                           for side in sides])
    every = reduce(DataFrame.union, [t.where("cand_id is not null").select(*keys).distinct()
                                     for t in (candidates, links, committee)]).distinct()
    names = latest_rows(candidates, "cand_id").select(*keys, "cand_name")
    found = every.join(names, keys, "left").join(given, keys, "left").join(spent, keys, "left")
    return found.select(
        *keys, "cand_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("committees", "individual_receipts")],
        *[F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c)
          for c in ("individual_total", *[f"{side}_total" for side in sides])])


#: The code list that each raw column is looked up in.
CODED_COLUMNS = {
    "candidate": (("cand_pty_affiliation", "party"), ("cand_office", "office"), ("cand_office_st", "state"),
                  ("cand_st", "state"), ("cand_status", "candidate_status"), ("cand_ici", "incumbent_challenger_status")),
    "committee": (("cmte_st", "state"), ("cmte_dsgn", "committee_designation"), ("cmte_tp", "committee_type"),
                  ("cmte_pty_affiliation", "party"), ("cmte_filing_freq", "committee_filing_frequency"),
                  ("org_tp", "entity_type"), ("org_tp", "interest_group_category")),
} | dict.fromkeys(("committee_contribution", "individual_contribution"), (
    ("state", "state"), ("amndt_ind", "amendment_code"), ("rpt_tp", "report_type"),
    ("transaction_pgi", "primary_general_indicator"), ("transaction_tp", "transaction_type"),
    ("entity_tp", "entity_type")))


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the raw tables that their code lists lack, with the code that was probably meant.

    The model maps them all to the first member of the list, so nothing else shows them.
    """
    found = []
    for table, columns in CODED_COLUMNS.items():
        codes = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("list_name"),
                                   F.col(column).alias("code")) for column, name in columns])
        found.append(read_table(spark, tables_dir, table).select(F.lit(table).alias("table_name"), CYCLE, F.inline(codes)))
    key = ["table_name", "column_name", "list_name", "code"]
    counts = reduce(DataFrame.unionByName, found).where("code is not null").groupBy(*key).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(CYCLE).alias("first_cycle"), F.max(CYCLE).alias("last_cycle"))
    lists = read_table(spark, tables_dir, "code_list").select("list_name", "code")
    plain = F.upper(F.trim("code")).alias("plain")
    meant = lists.groupBy("list_name", plain).agg(F.min("code").alias("likely_code"))
    lacking = counts.join(bounded_broadcast(lists), ["list_name", "code"], "left_anti").withColumn("plain", plain)
    return lacking.join(bounded_broadcast(meant), ["list_name", "plain"], "left").select(
        *key, "row_count", "first_cycle", "last_cycle", "likely_code")
