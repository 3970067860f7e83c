"""Jobs on the organizations behind receipts: what they and their employees give, and in which industry.

Employers are free text.  They are compared by a key without case, punctuation and legal form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstar.operators.clean import parse_amount
from civicstar.plans.people_jobs import PLACE, receipts_feed
from civicstar.plans.receipt_jobs import CYCLE, chain_amendments
from civicstar.session import new_work_dir
from civicstar.tables import read_table

#: Entries of an employer field that name no organization.
NO_ORGANIZATION = ("", "NONE", "N A", "RETIRED", "SELF EMPLOYED", "NOT EMPLOYED")
#: Words in the names of employers and occupations that tell the industry.  The first industry that fits holds.
INDUSTRY_WORDS = {
    "education": ("UNIVERSITY", "COLLEGE", "SCHOOL", "SCHOOLS", "ACADEMY", "TEACHER", "PROFESSOR", "PRINCIPAL"),
    "health": ("HOSPITAL", "CLINIC", "MEDICAL", "HEALTH", "HEALTHCARE", "DENTAL", "PHARMACY", "PHYSICIAN", "DOCTOR",
               "SURGEON", "NURSE", "DENTIST", "PHARMACIST", "PSYCHOLOGIST"),
    "law": ("LAW", "LEGAL", "ATTORNEY", "ATTORNEYS", "LAWYER", "PARALEGAL"),
    "real estate": ("REAL ESTATE", "REALTY", "REALTOR", "REALTORS", "PROPERTIES"),
    "finance": ("BANK", "INSURANCE", "FINANCIAL", "INVESTMENTS", "ACCOUNTANT", "CPA", "BANKER", "INVESTOR"),
    "technology": ("SOFTWARE", "TECHNOLOGY", "TECHNOLOGIES", "PROGRAMMER", "DEVELOPER"),
    "agriculture": ("FARM", "FARMS", "RANCH", "FARMER", "FARMING", "RANCHER"),
    "religion": ("CHURCH", "MINISTRIES", "PASTOR", "CLERGY", "MINISTER", "RABBI"),
    "arts and media": ("MEDIA", "NEWSPAPER", "STUDIOS", "ARTIST", "WRITER", "AUTHOR", "MUSICIAN", "ACTOR", "JOURNALIST"),
    "construction": ("CONSTRUCTION", "BUILDERS", "CONTRACTOR", "ARCHITECT", "ELECTRICIAN", "PLUMBER"),
    "engineering": ("ENGINEERING", "ENGINEER"),
    "government": ("CITY OF", "COUNTY OF", "STATE OF", "DEPARTMENT OF"),
}
NOT_WORKING = ("RETIRED", "STUDENT", "HOMEMAKER", "NOT EMPLOYED", "UNEMPLOYED", "DISABLED")
#: An employer has the industry of its staff if at least this many people name one and over half agree.
LEAST_COLLEAGUES = 5


def _words(name: str | Column) -> Column:
    """Upper-case letters and digits with one space in place of anything else."""
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " "))


def organization_key(name: str | Column) -> Column:
    """The name an organization is compared by, as ``ACME`` for 'Acme, Inc.'; NULL if it names none."""
    key = F.regexp_replace(_words(name), " (INC|LLC|LLP|CORP|CO|LTD)$", "")
    return F.when(~key.isin(*NO_ORGANIZATION) & ~key.startswith("INFORMATION REQUESTED"), key)


def organization_giving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organization and cycle what its employees gave and what its own committees gave or spent.

    A committee that names several organizations counts for each.
    """
    receipts, committees, spent = (read_table(spark, tables_dir, name) for name in (
        "individual_contribution", "committee", "committee_contribution"))
    key = ["organization", CYCLE]
    employees = (receipts.select(organization_key("employer").alias("organization"), CYCLE,
                                 parse_amount("transaction_amt").alias("amount"))
                 .where("organization is not null").groupBy(*key)
                 .agg(F.count(F.lit(1)).alias("employee_receipts"), F.sum("amount").alias("employee_total")))
    own = (committees.select(organization_key("connected_org_nm").alias("organization"), CYCLE, "cmte_id")
           .where("organization is not null").distinct())
    totals = (spent.where("cmte_id is not null").groupBy("cmte_id", CYCLE)
              .agg(F.sum(parse_amount("transaction_amt")).alias("total")))
    sponsors = own.join(totals, ["cmte_id", CYCLE], "left").groupBy(*key).agg(
        F.count("cmte_id").alias("committees"), F.sum("total").alias("committee_total"))
    both = employees.unionByName(sponsors, allowMissingColumns=True)
    return both.groupBy(*key).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in (
            ("employee_receipts", "long"), ("employee_total", "decimal(20,2)"),
            ("committees", "long"), ("committee_total", "decimal(20,2)"))])


def industry_of(words: Column) -> Column:
    """The industry that a name's words tell, or NULL."""
    found = [F.when(words.rlike(rf"(^| )({'|'.join(known)})( |$)"), industry)
             for industry, known in INDUSTRY_WORDS.items()]
    return F.coalesce(*found)


def industries(receipts: DataFrame) -> DataFrame:
    """``receipts`` summed per cycle and industry, with how many receipts each kind of evidence placed.

    An employer's name decides first, then the donor's occupation.  An occupation found in every industry, as
    MANAGER, takes the one that most of the employer's other donors work in.  What stays open is ``unknown``,
    and people without work are ``not working``.  ``receipts`` has name, employer, occupation, the cycle and
    an ``amount``.
    """
    spark, folder = receipts.sparkSession, new_work_dir(receipts.sparkSession, "industries")
    (receipts.groupBy("name", "employer", "occupation", CYCLE)
     .agg(F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("total"))
     .select("name", CYCLE, "receipts", "total", organization_key("employer").alias("organization"),
             _words("employer").alias("place"), _words("occupation").alias("job"))
     .withColumns({"by_employer": industry_of(F.col("organization")), "by_job": industry_of(F.col("job"))})
     .withColumn("idle", F.coalesce(F.col("job").isin(*NOT_WORKING), F.lit(False)) | F.coalesce(
         F.col("place").isin(*NOT_WORKING) & F.col("by_job").isNull(), F.lit(False))).drop("place")
     .write.parquet(folder))
    donors = spark.read.parquet(folder)
    unclear = ~F.col("idle") & F.col("by_employer").isNull() & F.col("organization").isNotNull()
    people = (donors.where(unclear & F.col("by_job").isNotNull()).select("organization", "by_job", "name").distinct()
              .groupBy("organization", "by_job").agg(F.count(F.lit(1)).alias("n")))
    every = F.sum("n").over(Window.partitionBy("organization"))
    staff = (people.withColumn("every", every).where((F.col("every") >= LEAST_COLLEAGUES) & (2 * F.col("n") > F.col("every")))
             .select("organization", F.col("by_job").alias("by_staff")))
    placed = donors.join(staff, "organization", "left").withColumn(
        "evidence", F.when(F.col("idle"), "none").when(F.col("by_employer").isNotNull(), "employer")
        .when(F.col("by_job").isNotNull(), "occupation").when(F.col("by_staff").isNotNull(), "colleagues")
        .otherwise("none"))
    industry = F.when(F.col("idle"), "not working").otherwise(
        F.coalesce("by_employer", "by_job", "by_staff", F.lit("unknown")))
    return placed.groupBy(CYCLE, industry.alias("industry")).agg(
        F.sum("receipts").alias("receipts"), F.sum("total").cast("decimal(20,2)").alias("total"),
        *[F.sum(F.when(F.col("evidence") == kind, F.col("receipts")).otherwise(0)).alias(f"by_{kind}")
          for kind in ("employer", "occupation", "colleagues")])


def donor_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual receipts per cycle and industry, with amended receipts counted once."""
    feed = receipts_feed(spark, tables_dir, CYCLE, "cmte_id", "rpt_tp", "tran_id", "file_num", "name", "employer",
                         "occupation", "transaction_amt")
    return industries(chain_amendments(feed).where("kept").drop(*PLACE))
