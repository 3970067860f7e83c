"""Jobs that build, publish and test the star schema from the raw tables.

Each public job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
feeds and the code lists as ``<name>.parquet``, and returns the DataFrame it
built.  Jobs that publish write into a fresh warehouse folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.operators.quality import (REPORT_SCHEMA, Check, check_relationship,
                                         check_rowcount, check_rowcount_with_default,
                                         check_unique, check_unique_combination, failures)
from civicstar.operators import quality as Q
from civicstar.plans import model as M
from civicstar.plans.warehouse import Warehouse
from civicstar.sinks.exports import export_parquet
from civicstar.sinks.tables import publish_view
from civicstar.tables import read_table

log = logging.getLogger(__name__)

TABLE_COMMENTS = {
    "dim_candidate": "Candidates, one row per candidate and cycle, plus the default member 1",
    "dim_committee": "Committees, one row per committee and cycle, plus the default member 1",
    "fact_committee_contribution": "Contributions from committees, one row per raw row",
    "fact_individual_contribution": "Contributions from individuals, one row per raw row",
    "contribution_summary": "Committee contributions summed by committee, candidate, "
                            "contributor state and transaction attributes",
}
COLUMN_COMMENTS = {
    "id": "Surrogate key; 1 is the default member in dimensions",
    "source_file_year": "Election cycle of the source file",
    "transaction_amount": "Amount; unparseable or out-of-range amounts are 0",
    "transaction_date": "Transaction date; NULL when the source text is not a valid date",
}

CODE_COMMENTS = {
    "id": "Rank of the code within its list (binary order); 1 is the unknown member '-'",
    "code": "Code as published in the code list",
}


class Star:
    """The model built from one tables folder; each part is built once on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._counts: dict[str, dict] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def code_frame(self) -> DataFrame:
        return M.code_dimensions(self.raw("code_list"))

    @cached_property
    def codes(self) -> M.CodeDims:
        return M.CodeDims.from_frame(self.code_frame)

    @cached_property
    def dim_candidate(self) -> DataFrame:
        return M.dim_candidate(self.raw("candidate"), self.codes, self._stats("candidate"))

    @cached_property
    def candidate_rows(self) -> int:
        dim = self.dim_candidate
        return self._counts.get("candidate", {}).get("rows") or dim.count()

    @cached_property
    def dim_committee(self) -> DataFrame:
        return M.dim_committee(self.raw("committee"), self.dim_candidate, self.codes,
                               self.candidate_rows, self._stats("committee"))

    @cached_property
    def committee_rows(self) -> int:
        dim = self.dim_committee
        return self._counts.get("committee", {}).get("rows") or dim.count()

    def _stats(self, name: str) -> dict:
        """Row counts reported while building a dimension (saves a count job)."""
        return self._counts.setdefault(name, {})

    @property
    def committee_contribution_rows(self) -> DataFrame:
        """The committee-contribution fact without ids, for views and summaries."""
        return M.contribution_rows(
            self.raw("committee_contribution"), self.dim_committee, self.codes,
            self.dim_candidate, self.committee_rows, self.candidate_rows)

    @property
    def individual_contribution_rows(self) -> DataFrame:
        """The individual-contribution fact without ids, for summaries."""
        return M.contribution_rows(
            self.raw("individual_contribution"), self.dim_committee, self.codes,
            committee_rows=self.committee_rows)

    @cached_property
    def fact_committee_contribution(self) -> DataFrame:
        return M.contribution_fact(self.committee_contribution_rows)

    @cached_property
    def fact_individual_contribution(self) -> DataFrame:
        return M.contribution_fact(self.individual_contribution_rows)

    def candidate_view(self) -> DataFrame:
        return M.candidate_view(self.dim_candidate, self.codes)

    def committee_view(self) -> DataFrame:
        return M.committee_view(self.dim_committee, self.dim_candidate, self.codes,
                                self.candidate_rows)

    def contribution_view(self) -> DataFrame:
        return M.contribution_view(self.committee_contribution_rows, self.dim_committee,
                                   self.dim_candidate, self.codes, self.committee_rows,
                                   self.candidate_rows)

    def contribution_summary(self) -> DataFrame:
        return M.contribution_summary(self.committee_contribution_rows, self.dim_committee,
                                      self.dim_candidate, self.codes, self.committee_rows,
                                      self.candidate_rows)

    def individual_receipts_summary(self) -> DataFrame:
        return M.individual_receipts_summary(self.individual_contribution_rows,
                                             self.dim_committee, self.codes,
                                             self.committee_rows)


class PublishedStar(Star):
    """The model as published by ``refresh_model``: dimensions and facts are read
    from the catalog layer instead of being rebuilt from the raw feeds, so
    analysis jobs over a large model scan the stored tables only."""

    def __init__(self, spark: SparkSession, tables_dir: str, database: str = "dimensional"):
        super().__init__(spark, tables_dir)
        self.database = database

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    @cached_property
    def code_frame(self) -> DataFrame:
        names = sorted(t.name.removeprefix("dim_") for t in self.spark.catalog.listTables(self.database)
                       if t.name.startswith("dim_") and t.name not in REQUIRED_TEXT and not t.isTemporary)
        return reduce(DataFrame.unionByName, [
            self._table(f"dim_{name}").select(F.lit(name).alias("list_name"), "*") for name in names])

    @cached_property
    def dim_candidate(self) -> DataFrame:
        return self._table("dim_candidate")

    @cached_property
    def dim_committee(self) -> DataFrame:
        return self._table("dim_committee")

    @cached_property
    def fact_committee_contribution(self) -> DataFrame:
        return self._table("fact_committee_contribution")

    @cached_property
    def fact_individual_contribution(self) -> DataFrame:
        return self._table("fact_individual_contribution")

    @property
    def committee_contribution_rows(self) -> DataFrame:
        return self.fact_committee_contribution

    @property
    def individual_contribution_rows(self) -> DataFrame:
        return self.fact_individual_contribution


# ------------------------------------------------------------------ data tests

ID_COLUMNS = {
    "dim_candidate": ("party_id", "office_id", "office_state_id", "candidate_status_id",
                      "incumbent_challenger_status_id", "mailing_state_id"),
    "dim_committee": ("state_id", "committee_designation_id", "committee_type_id", "party_id",
                      "entity_type_id", "filing_frequency_id", "interest_group_category_id",
                      "candidate_id"),
    "fact_committee_contribution": ("committee_id", "candidate_id", "state_id",
                                    "amendment_indicator_id", "report_type_id",
                                    "primary_general_indicator_id", "transaction_type_id",
                                    "entity_type_id"),
    "fact_individual_contribution": ("committee_id", "state_id", "amendment_indicator_id",
                                     "report_type_id", "primary_general_indicator_id",
                                     "transaction_type_id", "entity_type_id"),
}
# The dimension each foreign key refers to: a code list or a versioned dimension.
PARENTS = {
    "party_id": "party", "office_id": "office", "office_state_id": "state",
    "candidate_status_id": "candidate_status",
    "incumbent_challenger_status_id": "incumbent_challenger_status",
    "mailing_state_id": "state", "state_id": "state",
    "committee_designation_id": "committee_designation",
    "committee_type_id": "committee_type", "entity_type_id": "entity_type",
    "filing_frequency_id": "committee_filing_frequency",
    "interest_group_category_id": "interest_group_category",
    "candidate_id": "dim_candidate", "committee_id": "dim_committee",
    "amendment_indicator_id": "amendment_code", "report_type_id": "report_type",
    "primary_general_indicator_id": "primary_general_indicator",
    "transaction_type_id": "transaction_type",
}


def data_tests(star: Star, models: dict[str, DataFrame] | None = None) -> DataFrame:
    """The declared tests of the model as one report: not-null and unique ids,
    unique codes, unique (natural key, cycle) pairs, resolvable foreign keys and
    row counts.  Each model is scanned once per kind of test."""
    models = models or {}
    codes = star.codes
    spark = star.spark
    frames = {
        "dim_candidate": models.get("dim_candidate", star.dim_candidate),
        "dim_committee": models.get("dim_committee", star.dim_committee),
        "fact_committee_contribution": models.get("fact_committee_contribution",
                                                  star.fact_committee_contribution),
        "fact_individual_contribution": models.get("fact_individual_contribution",
                                                   star.fact_individual_contribution),
    }
    # Parent keys: every code dimension's ids and the two versioned dimensions' ids.
    parents = codes.all.select(F.col("list_name").alias("parent"), F.col("id").alias("key"))
    parents = parents.unionByName(frames["dim_candidate"].select(
        F.lit("dim_candidate").alias("parent"), F.col("id").alias("key")))
    parents = parents.unionByName(frames["dim_committee"].select(
        F.lit("dim_committee").alias("parent"), F.col("id").alias("key")))
    code_frame = codes.all
    parts = [code_frame.groupBy("list_name").agg(
        F.count_if(F.col("id").isNull()).cast("bigint").alias("failures")).select(
        F.concat(F.lit("dim_"), "list_name").alias("model"), F.lit("not_null").alias("test"),
        F.lit("id").alias("columns"), "failures")]
    parts.append(Q.unique_report(code_frame, "dim_", "id", group="list_name"))
    parts.append(Q.unique_report(code_frame, "dim_", "code", group="list_name"))
    for model, frame in frames.items():
        cols = ["id", *ID_COLUMNS[model]]
        parts.append(Q.not_null_report(frame, model, cols))
        parts.append(Q.unique_report(frame, model, "id"))
        parts.append(Q.relationships_report(frame, model,
                                            {c: PARENTS[c] for c in ID_COLUMNS[model]}, parents))
    parts += [
        Q.report_row("dim_candidate", "unique_combination", "cand_id,source_file_year",
                     check_unique_combination(frames["dim_candidate"],
                                              ["cand_id", "source_file_year"])),
        Q.report_row("dim_committee", "unique_combination", "cmte_id,source_file_year",
                     check_unique_combination(frames["dim_committee"],
                                              ["cmte_id", "source_file_year"])),
        Q.report_row("dim_candidate", "rowcount_match_with_default", "candidate",
                     check_rowcount_with_default(frames["dim_candidate"], star.raw("candidate"))),
        Q.report_row("dim_committee", "rowcount_match_with_default", "committee",
                     check_rowcount_with_default(frames["dim_committee"], star.raw("committee"))),
        Q.report_row("fact_committee_contribution", "rowcount_match", "committee_contribution",
                     check_rowcount(frames["fact_committee_contribution"],
                                    star.raw("committee_contribution"))),
        Q.report_row("fact_individual_contribution", "rowcount_match", "individual_contribution",
                     check_rowcount(frames["fact_individual_contribution"],
                                    star.raw("individual_contribution"))),
    ]
    views = {
        "candidate_view": (models.get("candidate_view") or star.candidate_view(), "dim_candidate"),
        "committee_view": (models.get("committee_view") or star.committee_view(), "dim_committee"),
        "contribution_view": (models.get("contribution_view") or star.contribution_view(),
                              "fact_committee_contribution"),
    }
    for view, (frame, base) in views.items():
        parts.append(Q.report_row(view, "rowcount_match", base, check_rowcount(frame, frames[base])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Code lists whose texts may be missing or shared.
LOOSE_LISTS = ("committee_filing_frequency", "interest_group_category")
#: Text columns of the dimensions that must be filled; in facts, all text columns and the amount must be.
REQUIRED_TEXT = {"dim_candidate": ("cand_id", "cand_name", "source_file_year"),
                 "dim_committee": ("cmte_id", "committee_name", "source_file_year")}


def required_columns(star: Star) -> DataFrame:
    """Missing texts, amounts and cycles per column of the model, and names that several codes of a list share.

    Facts are tested without their ids, so nothing is numbered or stored for the tests.
    """
    codes = star.code_frame.where(~F.col("list_name").isin(*LOOSE_LISTS))
    texts = ("code", "name", "updated_at")
    empty = codes.groupBy("list_name").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in texts])
    parts = [empty.select(F.concat(F.lit("dim_"), "list_name").alias("model"), F.lit("not_null").alias("test"),
                          F.explode(F.create_map(*[x for c in texts for x in (F.lit(c), F.col(c))]))
                          .alias("columns", "failures")),
             Q.unique_report(codes, "dim_", "name", group="list_name")]
    parts += [Q.not_null_report(getattr(star, model), model, columns) for model, columns in REQUIRED_TEXT.items()]
    for fact in ("committee_contribution", "individual_contribution"):
        rows = getattr(star, f"{fact}_rows")
        columns = [name for name, kind in rows.dtypes if kind == "string" and name not in M.FACT_ORDER] + ["transaction_amount"]
        parts.append(Q.not_null_report(rows, f"fact_{fact}", columns))
    return reduce(DataFrame.unionByName, parts)


def _report(checks: list[Check] | DataFrame, spark: SparkSession) -> DataFrame:
    """Run the checks once; the report (one row per check) is small and is kept
    as a local table, failures logged."""
    frame = checks if isinstance(checks, DataFrame) else failures(spark, checks)
    rows = frame.collect()
    for row in rows:
        if row["failures"]:
            log.warning("data test failed: %s %s(%s): %d", row["model"], row["test"],
                        row["columns"], row["failures"])
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# ------------------------------------------------------------------ jobs

def load_code_lists(spark: SparkSession, tables_dir: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Code lists to code dimensions: one table ``dimensional.dim_<list>`` per list.

    ``id`` is the rank of the code within its list in binary order, so the
    unknown member '-' gets id 1 wherever the list has it.
    """
    wh = warehouse or Warehouse.create(spark)
    star = Star(spark, tables_dir)
    codes = star.codes
    published = []
    for list_name in sorted(codes.by_list):
        table = wh.publish(codes.get(list_name), "dimensional", f"dim_{list_name}",
                           comment=f"Code dimension {list_name}", column_comments=CODE_COMMENTS)
        published.append(table.select(F.lit(list_name).alias("list_name"), "*"))
        _report([Check(f"dim_{list_name}", "unique", "id", check_unique(table, "id")),
                 Check(f"dim_{list_name}", "unique", "code", check_unique(table, "code"))],
                spark)
    out = published[0]
    for p in published[1:]:
        out = out.unionByName(p)
    return out


def build_dim_candidate(spark: SparkSession, tables_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the cycle-versioned candidate dimension, then test it."""
    wh = warehouse or Warehouse.create(spark)
    star = Star(spark, tables_dir)
    table = wh.publish(star.dim_candidate, "dimensional", "dim_candidate",
                       comment=TABLE_COMMENTS["dim_candidate"],
                       column_comments={k: COLUMN_COMMENTS[k] for k in ("id", "source_file_year")})
    _report([Check("dim_candidate", "unique", "id", check_unique(table, "id")),
             Check("dim_candidate", "unique_combination", "cand_id,source_file_year",
                   check_unique_combination(table, ["cand_id", "source_file_year"])),
             Check("dim_candidate", "rowcount_match_with_default", "candidate",
                   check_rowcount_with_default(table, star.raw("candidate")))], spark)
    return table


def build_dim_committee(spark: SparkSession, tables_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the cycle-versioned committee dimension, then test it."""
    wh = warehouse or Warehouse.create(spark)
    star = Star(spark, tables_dir)
    table = wh.publish(star.dim_committee, "dimensional", "dim_committee",
                       comment=TABLE_COMMENTS["dim_committee"],
                       column_comments={k: COLUMN_COMMENTS[k] for k in ("id", "source_file_year")})
    checks = [Check("dim_committee", "unique", "id", check_unique(table, "id")),
              Check("dim_committee", "unique_combination", "cmte_id,source_file_year",
                    check_unique_combination(table, ["cmte_id", "source_file_year"]))]
    for col in ID_COLUMNS["dim_committee"]:
        parent = PARENTS[col]
        parent_df = star.dim_candidate if parent == "dim_candidate" else star.codes.get(parent)
        checks.append(Check("dim_committee", "relationships", col,
                            check_relationship(table, col, parent_df, "id")))
    _report(checks, spark)
    return table


def _publish_fact(spark: SparkSession, star: Star, name: str, frame: DataFrame, raw: str,
                  warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.create(spark)
    table = wh.publish(frame, "dimensional", name, comment=TABLE_COMMENTS[name],
                       column_comments=COLUMN_COMMENTS, partition_by=("source_file_year",))
    _report([Check(name, "rowcount_match", raw, check_rowcount(table, star.raw(raw))),
             Check(name, "unique", "id", check_unique(table, "id"))], spark)
    return table.select(*frame.columns)


def build_fact_committee_contribution(spark: SparkSession, tables_dir: str,
                                      warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the committee-contribution fact, partitioned by cycle."""
    star = Star(spark, tables_dir)
    return _publish_fact(spark, star, "fact_committee_contribution",
                         star.fact_committee_contribution, "committee_contribution", warehouse)


def build_fact_individual_contribution(spark: SparkSession, tables_dir: str,
                                       warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the individual-contribution fact, partitioned by cycle."""
    star = Star(spark, tables_dir)
    return _publish_fact(spark, star, "fact_individual_contribution",
                         star.fact_individual_contribution, "individual_contribution", warehouse)


def candidate_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates with labels, published as the session view ``candidate_view``."""
    star = Star(spark, tables_dir)
    view = publish_view(star.candidate_view(), "candidate_view")
    _report([Check("candidate_view", "rowcount_match", "dim_candidate",
                   check_rowcount(view, star.dim_candidate))], spark)
    return view


def committee_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committees with labels, published as the session view ``committee_view``."""
    star = Star(spark, tables_dir)
    view = publish_view(star.committee_view(), "committee_view")
    _report([Check("committee_view", "rowcount_match", "dim_committee",
                   check_rowcount(view, star.dim_committee))], spark)
    return view


def contribution_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled committee contributions, published as the view ``contribution_view``."""
    star = Star(spark, tables_dir)
    view = publish_view(star.contribution_view(), "contribution_view")
    _report([Check("contribution_view", "rowcount_match", "fact_committee_contribution",
                   check_rowcount(view, star.committee_contribution_rows))], spark)
    return view


def contribution_summary(spark: SparkSession, tables_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """The analytics mart, published as ``analytics.contribution_summary`` with its
    display captions; returned with snake_case columns."""
    wh = warehouse or Warehouse.create(spark)
    star = Star(spark, tables_dir)
    summary = star.contribution_summary()
    wh.publish(M.published_summary(summary), "analytics", "contribution_summary",
               comment=TABLE_COMMENTS["contribution_summary"])
    published = spark.table("analytics.contribution_summary")
    return published.select(*[F.col(f"`{M.SUMMARY_CAPTIONS[c]}`").alias(c)
                              for c in summary.columns])


def individual_receipts_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual receipts and totals by cycle, committee, committee party and state."""
    return Star(spark, tables_dir).individual_receipts_summary()


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared data test of the model with its number of failures."""
    star = Star(spark, tables_dir)
    return _report(data_tests(star), spark)


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared tests on text, amount, cycle and label columns with their numbers of failures."""
    return _report(required_columns(Star(spark, tables_dir)), spark).withColumnRenamed("columns", "column_name")


def export_summary_parquet(spark: SparkSession, tables_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Export the mart as Snappy Parquet and return the exported files read back.

    The number of rows written is observed during the write and logged.
    """
    wh = warehouse or Warehouse.create(spark)
    summary = Star(spark, tables_dir).contribution_summary()
    path = wh.export_path("contribution_summary_parquet")
    rows = export_parquet(summary, path, codec="snappy")
    log.info("exported %d mart rows to %s", rows, path)
    return spark.read.parquet(path)


def refresh_model(spark: SparkSession, tables_dir: str,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the whole model: code dimensions, dimensions, facts, views, mart,
    data tests and the Parquet export.  Returns one row per model with its row count.

    Every table is written to a new version folder and then swapped into the
    catalog, so a run stopped at any point leaves complete earlier versions
    and a rerun gives the same contents.
    """
    wh = warehouse or Warehouse.create(spark)
    star = Star(spark, tables_dir)
    counts: list[tuple[str, int]] = []
    dim_comments = {k: COLUMN_COMMENTS[k] for k in ("id", "source_file_year")}
    for list_name in sorted(star.codes.by_list):
        t = wh.publish(star.codes.get(list_name), "dimensional", f"dim_{list_name}",
                       comment=f"Code dimension {list_name}", column_comments=CODE_COMMENTS)
        counts.append((f"dim_{list_name}", t.count()))
    cand = wh.publish(star.dim_candidate, "dimensional", "dim_candidate",
                      comment=TABLE_COMMENTS["dim_candidate"], column_comments=dim_comments)
    cmte = wh.publish(star.dim_committee, "dimensional", "dim_committee",
                      comment=TABLE_COMMENTS["dim_committee"], column_comments=dim_comments)
    counts += [("dim_candidate", cand.count()), ("dim_committee", cmte.count())]
    facts = {}
    for name in ("fact_committee_contribution", "fact_individual_contribution"):
        t = wh.publish(getattr(star, name), "dimensional", name, comment=TABLE_COMMENTS[name],
                       column_comments=COLUMN_COMMENTS, partition_by=("source_file_year",))
        facts[name] = t
        counts.append((name, t.count()))
    cv = publish_view(M.candidate_view(cand, star.codes), "candidate_view")
    mv = publish_view(M.committee_view(cmte, cand, star.codes, star.candidate_rows),
                      "committee_view")
    fv = publish_view(M.contribution_view(facts["fact_committee_contribution"], cmte, cand,
                                          star.codes, star.committee_rows, star.candidate_rows),
                      "contribution_view")
    counts += [("candidate_view", cv.count()), ("committee_view", mv.count()),
               ("contribution_view", fv.count())]
    summary = M.contribution_summary(facts["fact_committee_contribution"], cmte, cand,
                                     star.codes, star.committee_rows, star.candidate_rows)
    mart = wh.publish(M.published_summary(summary), "analytics", "contribution_summary",
                      comment=TABLE_COMMENTS["contribution_summary"])
    counts.append(("contribution_summary", mart.count()))
    _report(data_tests(star, {"dim_candidate": cand, "dim_committee": cmte, **facts,
                              "candidate_view": cv, "committee_view": mv,
                              "contribution_view": fv}), spark)
    export_parquet(mart, wh.export_path("contribution_summary_parquet"), codec="snappy")
    return spark.createDataFrame(counts, "model string, rows bigint")
