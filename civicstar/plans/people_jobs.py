"""Jobs that recognise people: donors under changing addresses, candidates under several ids.

The feeds have no id for a person.  Rows that agree in a name and something else are linked, and all
rows that links connect are one person, however many links lie between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.functions.text import no_accent
from civicstar.operators.clean import parse_amount
from civicstar.operators.components import connected_components
from civicstar.operators.lookups import join_spread
from civicstar.session import new_work_dir
from civicstar.tables import read_table

PLACE = ("source_table", "source_file_name", "source_file_row_number")


def receipts_feed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """First filings and later amendments as one feed, each loaded line once.

    ``source_table`` names the table.  Only ``columns`` (default: all) and the place of a line are read.
    """
    parts = []
    for name in ("individual_contribution", "refiled_contribution"):
        table = read_table(spark, tables_dir, name)
        wanted = [c for c in columns or table.columns if c not in PLACE]
        parts.append(table.select(F.lit(name).alias("source_table"), *PLACE[1:], *wanted))
    return parts[0].unionByName(parts[1]).dropDuplicates(list(PLACE))


def _plain(text: str) -> Column:
    """Upper case, without outer spaces, and with one space between words; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(text), " +", " ")), F.lit(""))


def donors(receipts: DataFrame) -> DataFrame:
    """One row per donor: the place of the first receipt, receipts, total, committees and cycles.

    Receipts share a donor if they have one name and either one five-digit zip code, or one employer and
    city.  A receipt with neither is a donor of its own, and one without a name is left out.

    Each zip code of a name is a node, and so is each employer and city; receipts that have both link the
    two.  Receipts are summed per pair of nodes, committee and cycle first, so that a name with very many
    receipts makes few rows.
    """
    spark, folder = receipts.sparkSession, new_work_dir(receipts.sparkSession, "donors")
    place = F.struct(*PLACE)
    named = (receipts.withColumns({"name": _plain("name"), "employer": _plain("employer"), "city": _plain("city"),
                                   "zip5": F.nullif(F.substring("zip_code", 1, 5), F.lit(""))})
             .where("name is not null")
             .withColumns({
                 "home": F.when(F.col("zip5").isNotNull(), F.xxhash64(F.lit("home"), "name", "zip5")),
                 "work": F.when(F.col("employer").isNotNull() & F.col("city").isNotNull(),
                                F.xxhash64(F.lit("work"), "name", "employer", "city"))})
             .withColumn("alone", F.when(F.col("home").isNull() & F.col("work").isNull(), place)))
    (named.groupBy("name", "home", "work", "alone", "cmte_id", "source_file_year")
     .agg(F.count(F.lit(1)).alias("receipts"), F.sum(parse_amount("transaction_amt")).alias("total"),
          F.min(place).alias("first")).write.parquet(folder))
    sums = spark.read.parquet(folder)
    links = connected_components(sums.select(F.col("home").alias("a"), F.col("work").alias("b")))
    node = F.coalesce("home", "work")
    known = join_spread(sums.where("alone is null").withColumn("node", node), links, "node")
    # The name stays in the key, so that equal hashes of two names can't join them.
    by_donor = (known.withColumn("donor", F.coalesce("component", "node")).drop("node", "component")
                .unionByName(sums.where("alone is not null").withColumn("donor", F.lit(None).cast("long"))))
    found = by_donor.groupBy("name", "donor", "alone").agg(
        F.min("first").alias("first"), F.sum("receipts").alias("receipts"),
        F.sum("total").cast("decimal(20,2)").alias("total"),
        # Two distinct counts in one aggregate would shuffle every row three times; these sets are small.
        F.size(F.collect_set("cmte_id")).cast("long").alias("committees"),
        F.size(F.collect_set("source_file_year")).cast("long").alias("cycles"))
    return found.select("first.*", "receipts", "total", "committees", "cycles")


def match_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All donors of the individual receipts and their amendments, with their totals."""
    return donors(receipts_feed(spark, tables_dir, "name", "employer", "city", "zip_code", "cmte_id",
                                "source_file_year", "transaction_amt"))


def people(candidates: DataFrame) -> DataFrame:
    """One row per candidate id with the person behind it, who is named by their smallest id.

    Ids belong to one person if they share a state and a name key: the letters of the last name, and those
    of the first word after the comma.  Upper case and accents don't matter, nor do middle names.
    """
    name = F.upper(no_accent("cand_name"))
    parts = F.split(name, ",", 2)
    last = F.regexp_replace(F.get(parts, F.lit(0)), r"\P{L}", "")
    first = F.regexp_replace(F.get(F.split(F.ltrim(F.get(parts, F.lit(1))), " "), F.lit(0)), r"\P{L}", "")
    state = F.upper(F.trim("cand_st"))
    known = (last != "") & (first != "") & (state != "")
    rows = candidates.where("cand_id is not null").select(
        "cand_id", "cand_office", "source_file_year",
        # Ids sort before name keys, so a component is named by its smallest id.
        F.concat(F.lit("id:"), "cand_id").alias("a"),
        F.when(known, F.concat_ws("|", F.lit("name:"), last, first, state)).alias("b"))
    person = F.coalesce(F.substr("component", F.lit(4)), "cand_id").alias("person_id")
    found = rows.join(connected_components(rows.select("a", "b")).withColumnRenamed("node", "a"), "a", "left") \
        .select("cand_id", person, "cand_office", "source_file_year")
    career = found.groupBy("person_id").agg(
        F.count_distinct("cand_id").alias("candidacies"), F.array_sort(F.collect_set("cand_office")).alias("offices"),
        F.min("source_file_year").alias("first_cycle"), F.max("source_file_year").alias("last_cycle"))
    return (found.select("cand_id", "person_id").distinct().join(career, "person_id")
            .select("cand_id", "person_id", "candidacies", "offices", "first_cycle", "last_cycle"))


def match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every candidate id, across offices and spellings."""
    columns = ("cand_id", "cand_name", "cand_st", "cand_office", "source_file_year")
    return people(read_table(spark, tables_dir, "candidate").select(*columns)
                  .unionByName(read_table(spark, tables_dir, "returning_candidate").select(*columns)))
