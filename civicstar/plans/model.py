"""The campaign-finance star schema.

Code dimensions come from code lists; candidates and committees become
cycle-versioned dimensions with a default member (id 1) so that every foreign
key resolves; the two contribution feeds become facts.  Wide views label the
committee fact, and the analytics mart sums it.

All functions take and return DataFrames.  Dimensions that get surrogate keys
are checkpointed while numbering (see ``operators.keys``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civicstar.operators.clean import parse_amount, parse_date, project_captions
from civicstar.operators.keys import surrogate_key
from civicstar.operators.lookups import (bounded_broadcast, lookup_key, lookup_versioned_key)

# Largest labelled committee table that is broadcast to the fact.
COMMITTEE_LABELS_MAX_ROWS = 1_000_000


def code_dimensions(code_list: DataFrame) -> DataFrame:
    """All code dimensions in one frame: ``id`` is the 1-based rank of ``code``
    within its list, in binary (case-sensitive) order.

    A code list holds at most a few hundred codes, so the window partitioned
    by list is small.
    """
    w = Window.partitionBy("list_name").orderBy(F.col("code").asc_nulls_last())
    return code_list.select(
        "list_name", F.row_number().over(w).cast("bigint").alias("id"), "code", "name",
        "explanation", F.current_timestamp().alias("updated_at"))


def with_unknown_members(code_list: DataFrame, name: str = "Unknown") -> DataFrame:
    """Add a '-' member to every list that lacks one, so that unknown codes map to
    that member (id 1, since '-' sorts first) instead of the list's first code."""
    lists = code_list.groupBy("list_name").agg(
        F.count_if(F.col("code") == "-").alias("__has"))
    missing = lists.where(F.col("__has") == 0).select(
        "list_name", F.lit("-").alias("code"), F.lit(name).alias("name"),
        F.lit(None).cast("string").alias("explanation"))
    return code_list.unionByName(missing)


def code_dimension(dims: DataFrame, list_name: str) -> DataFrame:
    return dims.where(F.col("list_name") == list_name).drop("list_name")


@dataclass
class CodeDims:
    """Code dimensions by list, each small and safe to broadcast."""

    all: DataFrame
    by_list: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, dims: DataFrame) -> "CodeDims":
        rows = {r["list_name"]: r["n"] for r in
                dims.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        return cls(dims, {name: code_dimension(dims, name) for name in rows}, rows)

    def get(self, name: str) -> DataFrame:
        if name not in self.by_list:
            empty = self.all.where(F.lit(False)).drop("list_name")
            return empty
        return self.by_list[name]

    def lookup(self, df: DataFrame, list_name: str, code_col: str, key_col: str) -> DataFrame:
        return lookup_key(df, self.get(list_name), code_col, key_col,
                          dim_rows=self.rows.get(list_name, 0))


def _text(c: str, default: str = "") -> F.Column:
    return F.coalesce(F.col(c), F.lit(default))


CANDIDATE_DEFAULT = {
    "id": 1, "cand_id": "N/A", "cand_name": "Not Applicable", "party_id": 1, "office_id": 1,
    "office_state_id": 1, "candidate_status_id": 1, "incumbent_challenger_status_id": 1,
    "mailing_state_id": 1, "election_year": "", "office_district": "",
    "principal_campaign_committee": "", "street_1": "", "street_2": "", "city": "",
    "zip_code": "", "source_file_year": "",
}

COMMITTEE_DEFAULT = {
    "id": 1, "cmte_id": "N/A", "committee_name": "Not Applicable", "treasurer_name": "",
    "state_id": 1, "committee_designation_id": 1, "committee_type_id": 1, "party_id": 1,
    "entity_type_id": 1, "filing_frequency_id": 1, "interest_group_category_id": 1,
    "candidate_id": 1, "street_1": "", "street_2": "", "city": "", "zip_code": "",
    "connected_organization_name": "", "source_file_year": "",
}


def with_default_member(dim: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """``UNION ALL`` of one constant row so that foreign key 1 always resolves."""
    schema = dim.schema
    default = dim.sparkSession.createDataFrame(
        [tuple(row[f.name] for f in schema.fields)],
        T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields]))
    return default.unionByName(dim)


def dim_candidate(candidate: DataFrame, codes: CodeDims, stats: dict | None = None) -> DataFrame:
    """Cycle-versioned candidate dimension: one row per raw row plus the default.

    Ids count from 2 in order of ``cand_id`` (NULL last), then cycle, file and
    line.  Code lookups are exact on raw text; NULL or unknown codes give 1.
    """
    c = candidate
    for list_name, code_col, key_col in (
            ("party", "cand_pty_affiliation", "party_id"),
            ("office", "cand_office", "office_id"),
            ("state", "cand_office_st", "office_state_id"),
            ("candidate_status", "cand_status", "candidate_status_id"),
            ("incumbent_challenger_status", "cand_ici", "incumbent_challenger_status_id"),
            ("state", "cand_st", "mailing_state_id")):
        c = codes.lookup(c, list_name, code_col, key_col)
    shaped = c.select(
        "cand_id", "cand_name", "party_id", "office_id", "office_state_id",
        "candidate_status_id", "incumbent_challenger_status_id", "mailing_state_id",
        _text("cand_election_yr").alias("election_year"),
        _text("cand_office_district").alias("office_district"),
        _text("cand_pcc").alias("principal_campaign_committee"),
        _text("cand_st1").alias("street_1"), _text("cand_st2").alias("street_2"),
        _text("cand_city").alias("city"), _text("cand_zip").alias("zip_code"),
        _text("source_file_year").alias("source_file_year"),
        F.col("source_file_year").alias("__cycle"), "source_file_name",
        "source_file_row_number")
    counted: dict = {}
    keyed = surrogate_key(shaped, ["cand_id", "__cycle", "source_file_name",
                                   "source_file_row_number"], start=2, stats=counted)
    keyed = keyed.drop("__cycle", "source_file_name", "source_file_row_number")
    if stats is not None:
        stats["rows"] = counted["rows"] + 1
    return with_default_member(keyed, CANDIDATE_DEFAULT)


def dim_committee(committee: DataFrame, candidates: DataFrame, codes: CodeDims,
                  candidate_rows: int | None = None, stats: dict | None = None) -> DataFrame:
    """Cycle-versioned committee dimension with the same-cycle candidate.

    ``org_tp`` is looked up both as an entity type and as an interest-group
    category, as the feed mixes the two code sets in one column.
    """
    c = committee
    for list_name, code_col, key_col in (
            ("state", "cmte_st", "state_id"),
            ("committee_designation", "cmte_dsgn", "committee_designation_id"),
            ("committee_type", "cmte_tp", "committee_type_id"),
            ("party", "cmte_pty_affiliation", "party_id"),
            ("entity_type", "org_tp", "entity_type_id"),
            ("committee_filing_frequency", "cmte_filing_freq", "filing_frequency_id"),
            ("interest_group_category", "org_tp", "interest_group_category_id")):
        c = codes.lookup(c, list_name, code_col, key_col)
    c = lookup_versioned_key(c, candidates, "cand_id", "source_file_year", "candidate_id",
                             dim_rows=candidate_rows)
    shaped = c.select(
        "cmte_id", _text("cmte_nm", "Unspecified").alias("committee_name"),
        _text("tres_nm").alias("treasurer_name"), "state_id", "committee_designation_id",
        "committee_type_id", "party_id", "entity_type_id", "filing_frequency_id",
        "interest_group_category_id", "candidate_id",
        _text("cmte_st1").alias("street_1"), _text("cmte_st2").alias("street_2"),
        _text("cmte_city").alias("city"), _text("cmte_zip").alias("zip_code"),
        _text("connected_org_nm").alias("connected_organization_name"),
        _text("source_file_year").alias("source_file_year"),
        F.col("source_file_year").alias("__cycle"), "source_file_name",
        "source_file_row_number")
    counted: dict = {}
    keyed = surrogate_key(shaped, ["cmte_id", "__cycle", "source_file_name",
                                   "source_file_row_number", "candidate_id"], start=2,
                          stats=counted)
    keyed = keyed.drop("__cycle", "source_file_name", "source_file_row_number")
    if stats is not None:
        stats["rows"] = counted["rows"] + 1
    return with_default_member(keyed, COMMITTEE_DEFAULT)


FACT_TEXT = (
    ("sub_id", "sub_id"), ("tran_id", "transaction_id"), ("file_num", "file_number"),
    ("image_num", "image_number"),
)
CONTRIBUTOR_TEXT = (
    ("name", "contributor_name"), ("city", "contributor_city"),
    ("zip_code", "contributor_zip_code"), ("employer", "contributor_employer"),
    ("occupation", "contributor_occupation"), ("other_id", "other_id"),
    ("memo_cd", "memo_code"), ("memo_text", "memo_text"),
    ("source_file_year", "source_file_year"),
)
FACT_CODE_LOOKUPS = (
    ("state", "state", "state_id"),
    ("amendment_code", "amndt_ind", "amendment_indicator_id"),
    ("report_type", "rpt_tp", "report_type_id"),
    ("primary_general_indicator", "transaction_pgi", "primary_general_indicator_id"),
    ("transaction_type", "transaction_tp", "transaction_type_id"),
    ("entity_type", "entity_tp", "entity_type_id"),
)


FACT_ORDER = ("__sub_id", "__cycle", "__file", "__line")


def contribution_rows(raw: DataFrame, committees: DataFrame, codes: CodeDims,
                      candidates: DataFrame | None = None,
                      committee_rows: int | None = None,
                      candidate_rows: int | None = None) -> DataFrame:
    """The rows of a contribution fact without ids: one per raw row, with versioned
    and code keys, a parsed date and a decimal(10,2) amount.

    ``candidates`` adds ``candidate_id`` (committee contributions only).  Views and
    summaries read these rows, so that only the columns they use are scanned.  The
    columns of ``FACT_ORDER`` give the numbering order.
    """
    f = lookup_versioned_key(raw, committees, "cmte_id", "source_file_year", "committee_id",
                             dim_rows=committee_rows)
    key_cols = ["committee_id"]
    if candidates is not None:
        f = lookup_versioned_key(f, candidates, "cand_id", "source_file_year", "candidate_id",
                                 dim_rows=candidate_rows)
        key_cols.append("candidate_id")
    for list_name, code_col, key_col in FACT_CODE_LOOKUPS:
        f = codes.lookup(f, list_name, code_col, key_col)
        key_cols.append(key_col)
    return f.select(
        *[_text(src).alias(dst) for src, dst in FACT_TEXT], *key_cols,
        parse_date("transaction_dt").alias("transaction_date"),
        parse_amount("transaction_amt").alias("transaction_amount"),
        *[_text(src).alias(dst) for src, dst in CONTRIBUTOR_TEXT],
        F.col("sub_id").alias("__sub_id"), F.col("source_file_year").alias("__cycle"),
        F.col("source_file_name").alias("__file"),
        F.col("source_file_row_number").alias("__line"))


def contribution_fact(rows: DataFrame) -> DataFrame:
    """``contribution_rows`` with ids 1..n in order of raw ``sub_id`` as text (NULL
    last), then cycle, file and line.

    This takes the only shuffle of whole rows: they are stored by cycle, as the
    published fact is.
    """
    keys = [c for c in ("committee_id", "candidate_id") if c in rows.columns]
    return surrogate_key(rows, [*FACT_ORDER, *keys], start=1, store_by="source_file_year").drop(*FACT_ORDER)


# ---------------------------------------------------------------- wide views

def _code_labels(codes: CodeDims, list_name: str, prefix: str, with_code: bool = True,
                 with_explanation: bool = False) -> DataFrame:
    d = codes.get(list_name)
    cols = [F.col("id").alias(f"{prefix}__id")]
    if with_code:
        cols.append(F.col("code").alias(f"{prefix}_code"))
    cols.append(F.col("name").alias(prefix))
    if with_explanation:
        cols.append(F.col("explanation").alias(f"{prefix}_explanation"))
    return bounded_broadcast(d.select(*cols), known_rows=codes.rows.get(list_name, 0))


def candidate_view(candidates: DataFrame, codes: CodeDims) -> DataFrame:
    """Candidates with labels in place of code keys, without the cycle."""
    out = candidates
    for list_name, key, prefix, code in (
            ("party", "party_id", "party", True), ("office", "office_id", "office", False),
            ("state", "office_state_id", "office_state", True),
            ("candidate_status", "candidate_status_id", "candidate_status", False),
            ("incumbent_challenger_status", "incumbent_challenger_status_id",
             "incumbent_challenger_status", False),
            ("state", "mailing_state_id", "mailing_state", True)):
        lab = _code_labels(codes, list_name, prefix, with_code=code)
        out = out.join(lab, F.col(key) == F.col(f"{prefix}__id"), "inner")
    return out.select(
        "id", "cand_id", "cand_name", "party_code", "party", "office", "office_state_code",
        "office_state", "candidate_status", "incumbent_challenger_status", "election_year",
        "office_district", "principal_campaign_committee", "street_1", "street_2", "city",
        "mailing_state_code", "mailing_state", "zip_code")


def committee_view(committees: DataFrame, candidates: DataFrame, codes: CodeDims,
                   candidate_rows: int | None = None) -> DataFrame:
    """Committees with code labels and the linked candidate's id and name."""
    out = committees
    for list_name, key, prefix, expl in (
            ("state", "state_id", "state", False),
            ("committee_designation", "committee_designation_id", "committee_designation", False),
            ("committee_type", "committee_type_id", "committee_type", True),
            ("party", "party_id", "party", False),
            ("entity_type", "entity_type_id", "entity_type", False),
            ("committee_filing_frequency", "filing_frequency_id", "filing_frequency", False),
            ("interest_group_category", "interest_group_category_id",
             "interest_group_category", False)):
        lab = _code_labels(codes, list_name, prefix, with_explanation=expl)
        out = out.join(lab, F.col(key) == F.col(f"{prefix}__id"), "inner")
    cand = bounded_broadcast(candidates.select(F.col("id").alias("cand__id"), "cand_id",
                                               F.col("cand_name").alias("candidate_name")),
                             known_rows=candidate_rows)
    out = out.join(cand, F.col("candidate_id") == F.col("cand__id"), "left")
    return out.select(
        "id", "cmte_id", "committee_name", "treasurer_name", "state_code", "state",
        "committee_designation_code", "committee_designation", "committee_type_code",
        "committee_type", "committee_type_explanation", "party_code", "party",
        "entity_type_code", "entity_type", "filing_frequency_code", "filing_frequency",
        "interest_group_category_code", "interest_group_category", "cand_id",
        "candidate_name", "street_1", "street_2", "city", "zip_code",
        "connected_organization_name")


def committee_labels(committees: DataFrame, candidates: DataFrame, codes: CodeDims,
                     candidate_rows: int | None = None) -> DataFrame:
    """Each committee id with the labels the contribution view shows for it:
    the receiving committee and the candidate linked to that committee."""
    out = committees.select(
        F.col("id").alias("receiving_committee_id"),
        F.col("cmte_id").alias("receiving_committee_registry_id"),
        F.col("committee_name").alias("receiving_committee_name"),
        F.col("treasurer_name").alias("receiving_committee_treasurer"),
        "state_id", "committee_designation_id", "committee_type_id", "party_id",
        F.col("candidate_id").alias("linked_candidate_id"))
    for list_name, key, prefix in (
            ("state", "state_id", "receiving_committee_state"),
            ("committee_designation", "committee_designation_id",
             "receiving_committee_designation"),
            ("committee_type", "committee_type_id", "receiving_committee_type"),
            ("party", "party_id", "receiving_committee_party")):
        lab = _code_labels(codes, list_name, prefix)
        out = out.join(lab, F.col(key) == F.col(f"{prefix}__id"), "inner")
    cand = candidate_labels(candidates, codes, candidate_rows)
    out = out.join(cand, F.col("linked_candidate_id") == F.col("cand__id"), "left")
    return out.select(
        "receiving_committee_id", "receiving_committee_registry_id",
        "receiving_committee_name", "receiving_committee_treasurer",
        "receiving_committee_state_code", "receiving_committee_state",
        "receiving_committee_designation_code", "receiving_committee_designation",
        "receiving_committee_type_code", "receiving_committee_type",
        "receiving_committee_party_code", "receiving_committee_party",
        "candidate_registry_id", "candidate_name", "candidate_party_code", "candidate_party",
        "candidate_office", "candidate_office_state_code", "candidate_office_state",
        "candidate_office_district", "candidate_election_year",
        "candidate_incumbent_challenger_status")


def candidate_labels(candidates: DataFrame, codes: CodeDims,
                     candidate_rows: int | None = None) -> DataFrame:
    """Each candidate id (``cand__id``) with the candidate labels of the wide view."""
    cand = candidates.select(
        F.col("id").alias("cand__id"), F.col("cand_id").alias("candidate_registry_id"),
        F.col("cand_name").alias("candidate_name"), F.col("party_id").alias("cand_party_id"),
        F.col("office_id").alias("cand_office_id"),
        F.col("office_state_id").alias("cand_office_state_id"),
        F.col("office_district").alias("candidate_office_district"),
        F.col("election_year").alias("candidate_election_year"),
        F.col("incumbent_challenger_status_id").alias("cand_ici_id"))
    for list_name, key, prefix, code in (
            ("party", "cand_party_id", "candidate_party", True),
            ("office", "cand_office_id", "candidate_office", False),
            ("state", "cand_office_state_id", "candidate_office_state", True),
            ("incumbent_challenger_status", "cand_ici_id",
             "candidate_incumbent_challenger_status", False)):
        lab = _code_labels(codes, list_name, prefix, with_code=code)
        cand = cand.join(lab, F.col(key) == F.col(f"{prefix}__id"), "left")
    cand = cand.select("cand__id", "candidate_registry_id", "candidate_name",
                       "candidate_party_code", "candidate_party", "candidate_office",
                       "candidate_office_state_code", "candidate_office_state",
                       "candidate_office_district", "candidate_election_year",
                       "candidate_incumbent_challenger_status")
    return bounded_broadcast(cand, known_rows=candidate_rows)


CONTRIBUTION_VIEW_COLUMNS = (
    "sub_id", "transaction_id", "file_number", "image_number", "transaction_date",
    "transaction_amount", "receiving_committee_id", "receiving_committee_registry_id",
    "receiving_committee_name", "receiving_committee_treasurer",
    "receiving_committee_state_code", "receiving_committee_state",
    "receiving_committee_designation_code", "receiving_committee_designation",
    "receiving_committee_type_code", "receiving_committee_type",
    "receiving_committee_party_code", "receiving_committee_party", "candidate_registry_id",
    "candidate_name", "candidate_party_code", "candidate_party", "candidate_office",
    "candidate_office_state_code", "candidate_office_state", "candidate_office_district",
    "candidate_election_year", "candidate_incumbent_challenger_status", "contributor_name",
    "contributor_city", "contributor_state_code", "contributor_state",
    "contributor_zip_code", "contributor_employer", "contributor_occupation",
    "amendment_indicator_code", "amendment_indicator", "report_type_code", "report_type",
    "primary_general_indicator_code", "primary_general_indicator", "transaction_type_code",
    "transaction_type", "entity_type_code", "entity_type", "other_id", "memo_code",
    "memo_text",
)

FACT_LABELS = (
    ("state", "state_id", "contributor_state"),
    ("amendment_code", "amendment_indicator_id", "amendment_indicator"),
    ("report_type", "report_type_id", "report_type"),
    ("primary_general_indicator", "primary_general_indicator_id", "primary_general_indicator"),
    ("transaction_type", "transaction_type_id", "transaction_type"),
    ("entity_type", "entity_type_id", "entity_type"),
)


def label_fact_codes(fact: DataFrame, codes: CodeDims,
                     keys: tuple[str, ...] | None = None) -> DataFrame:
    """Join code and label columns for the fact's code keys (all, or ``keys``)."""
    out = fact
    for list_name, key, prefix in FACT_LABELS:
        if keys is not None and key not in keys:
            continue
        lab = _code_labels(codes, list_name, prefix)
        out = out.join(lab, F.col(key) == F.col(f"{prefix}__id"), "inner")
    return out


def contribution_view(fact: DataFrame, committees: DataFrame, candidates: DataFrame,
                      codes: CodeDims, committee_rows: int | None = None,
                      candidate_rows: int | None = None,
                      candidate_from: str = "committee") -> DataFrame:
    """Each committee contribution fully labelled.

    By default the candidate shown is the one linked to the receiving committee,
    not the fact's own candidate key; ``candidate_from='fact'`` shows the fact's
    candidate instead.  Committee and candidate labels are resolved once per
    committee (or candidate) and joined to the fact as one table.
    """
    labels = bounded_broadcast(committee_labels(committees, candidates, codes, candidate_rows),
                               max_rows=COMMITTEE_LABELS_MAX_ROWS, known_rows=committee_rows)
    out = fact.join(labels, F.col("committee_id") == F.col("receiving_committee_id"), "inner")
    if candidate_from == "fact":
        cand_cols = [c for c in CONTRIBUTION_VIEW_COLUMNS if c.startswith("candidate_")]
        own = candidate_labels(candidates, codes, candidate_rows)
        out = out.drop(*cand_cols).join(own, F.col("candidate_id") == F.col("cand__id"), "left")
    elif candidate_from != "committee":
        raise ValueError("candidate_from is 'committee' or 'fact'")
    out = label_fact_codes(out, codes)
    return out.select(*CONTRIBUTION_VIEW_COLUMNS)


# ---------------------------------------------------------------- analytics mart

SUMMARY_COLUMNS = (
    ("receiving_committee_registry_id", "committee_registry_id", "Committee Registry ID"),
    ("receiving_committee_name", "committee", "Committee"),
    ("receiving_committee_state_code", "committee_state_code", "CommitteeState Code"),
    ("receiving_committee_state", "committee_state", "Committee State"),
    ("receiving_committee_designation", "committee_designation", "Committee Designation"),
    ("receiving_committee_type", "committee_type", "Commitee Type"),
    ("receiving_committee_party", "committee_party", "Committee Party"),
    ("candidate_registry_id", "candidate_registry_id", "Candidate Registry ID"),
    ("candidate_name", "candidate", "Candidate"),
    ("candidate_party", "party", "Party"),
    ("candidate_office", "office", "Office"),
    ("candidate_office_state_code", "state_code", "State Code"),
    ("candidate_office_state", "state", "State"),
    ("candidate_election_year", "election_year", "Election Year"),
    ("candidate_incumbent_challenger_status", "incumbent_challenger", "Incumbent/Challenger"),
    ("contributor_state_code", "contributor_state_code", "Contributor State Code"),
    ("contributor_state", "contributor_state", "Contributor State"),
    ("amendment_indicator", "amendment_indicator", "Amendment Indicator"),
    ("report_type", "report_type", "Report Type"),
    ("transaction_type_code", "transaction_type_code", "Transaction Type Code"),
    ("transaction_type", "transaction_type", "Transaction Type"),
    ("entity_type", "entity_type", "Entity Type"),
)
# Candidate columns shown as 'n/a' when no candidate resolves.
SUMMARY_CANDIDATE_COLUMNS = {"candidate_registry_id", "candidate", "party", "office",
                             "state_code", "state", "election_year", "incumbent_challenger"}
# Display captions of the published mart, spelling kept as published.
SUMMARY_CAPTIONS = {snake: caption for _, snake, caption in SUMMARY_COLUMNS}
SUMMARY_CAPTIONS["total"] = "Total"


def contribution_summary(fact: DataFrame, committees: DataFrame, candidates: DataFrame,
                         codes: CodeDims, committee_rows: int | None = None,
                         candidate_rows: int | None = None) -> DataFrame:
    """The analytics mart: summed amounts by 22 committee, candidate, geography and
    transaction attributes, in snake_case columns.

    The fact is first summed by its integer keys (a map-side combined shuffle
    of narrow rows), then labelled, then summed again by the labels, since
    different keys can share labels.
    """
    keys = ["committee_id", "state_id", "amendment_indicator_id", "report_type_id",
            "transaction_type_id", "entity_type_id"]
    pre = fact.groupBy(*keys).agg(F.sum("transaction_amount").alias("__amount"))
    labels = bounded_broadcast(committee_labels(committees, candidates, codes, candidate_rows),
                               max_rows=COMMITTEE_LABELS_MAX_ROWS, known_rows=committee_rows)
    out = pre.join(labels, F.col("committee_id") == F.col("receiving_committee_id"), "inner")
    out = label_fact_codes(out, codes, tuple(keys))
    grouped = []
    for src, snake, _ in SUMMARY_COLUMNS:
        col = F.col(src)
        if snake in SUMMARY_CANDIDATE_COLUMNS:
            col = F.coalesce(col.cast("string"), F.lit("n/a"))
        grouped.append(col.alias(snake))
    return (out.groupBy(*grouped)
            .agg(F.sum("__amount").cast("decimal(20,2)").alias("total")))


def published_summary(summary: DataFrame) -> DataFrame:
    """The mart with its published display captions."""
    return project_captions(summary, {c: SUMMARY_CAPTIONS[c] for c in summary.columns})


def individual_receipts_summary(fact: DataFrame, committees: DataFrame,
                                codes: CodeDims, committee_rows: int | None = None) -> DataFrame:
    """Receipts and totals by cycle, receiving committee, its party and contributor state.

    Pre-aggregates the fact by (cycle, committee id, state id) before any
    label join; a committee holding a third of all rows only adds partial
    sums, never a hot shuffle key of raw rows.
    """
    pre = (fact.groupBy("source_file_year", "committee_id", "state_id")
           .agg(F.count(F.lit(1)).alias("__n"), F.sum("transaction_amount").alias("__amount")))
    cmte = bounded_broadcast(committees.select(
        F.col("id").alias("cm__id"), F.col("cmte_id").alias("committee_registry_id"),
        "committee_name", F.col("party_id").alias("cm_party_id")), known_rows=committee_rows)
    out = pre.join(cmte, F.col("committee_id") == F.col("cm__id"), "inner")
    party = _code_labels(codes, "party", "committee_party", with_code=False)
    out = out.join(party, F.col("cm_party_id") == F.col("committee_party__id"), "inner")
    state = _code_labels(codes, "state", "contributor_state")
    out = out.join(state, F.col("state_id") == F.col("contributor_state__id"), "inner")
    return (out.groupBy("source_file_year", "committee_registry_id", "committee_name",
                        "committee_party", "contributor_state_code")
            .agg(F.sum("__n").cast("bigint").alias("receipts"),
                 F.sum("__amount").cast("decimal(20,2)").alias("total")))
