"""Scanner reports: validation, identity, severity counts and findings.

Reports are deduplicated by ``report_id`` first (redeliveries are identical
copies), then each raw document is parsed once into a VARIANT root. Every
projection below is a narrow per-row expression over that root -- nested
arrays are handled with higher-order functions or generators -- so nothing
here shuffles except the deduplication.

Each consumer applies the typing rules of its own decoder (see
``scanfleet.functions.json_types``): a wrongly typed Title, for example,
removes a report's findings but leaves its counts, and a wrongly typed
ArtifactName rejects the whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.functions import json_types as J
from scanfleet.functions.expressions import let
from scanfleet.functions.image_ref import with_image_ref
from scanfleet.functions.severity import COUNT_COLUMNS, normalize_severity
from scanfleet.functions.text import equals_ignore_case, first_non_empty, trim_space
from scanfleet.schemas import REPORT_PLACE
from scanfleet.session import materialize

ROOT = "_root"

REJECT_INVALID_JSON = "invalid_json"
REJECT_TOO_LARGE = "report_too_large"
REJECT_INVALID_METADATA = "invalid_metadata"
REJECT_MISSING_IMAGE_NAME = "missing_image_name"
ACCEPTED = "accepted"

ENVELOPE_COLUMNS = ["report_id", "ingested_at", "raw", "image_override", "tag_override", "digest_override"]


#: Redelivered rows whose places are sent to every task; beyond, reports are shuffled by id.
MAX_SENT_REPEATS = 500_000


def redelivered_places(envelopes: DataFrame) -> DataFrame:
    """The places of all rows but one of each report that was delivered several times.

    Only ids and places are read. The first place of a report is the one that stays.
    """
    narrow = envelopes.select("report_id", F.struct(*REPORT_PLACE).alias("place"))
    firsts = narrow.groupBy("report_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return narrow.join(firsts, "report_id").where("place <> first").select("place.*")


def parse_in_place(reports: DataFrame, raw: str = "raw") -> DataFrame:
    """Rows with their parsed root, each parsed once where it is read.

    The root comes out of a generator. Filters on values derived from it stay above that,
    while above a plain projection the optimizer would copy the parse into all of them.
    """
    return reports.select("*", F.explode(F.array(J.parse_document(F.col(raw)))).alias(ROOT))


def distinct_reports(envelopes: DataFrame) -> DataFrame:
    """One row per report_id with its parsed root; redelivered rows are identical, so any copy will do.

    Reports can be large, so their text should not move before it is parsed. Where rows know
    their place in a file, the few repeated places are found first, from ids alone, and left
    out of the scan. Otherwise, or if the files hold too few row groups to occupy all cores
    or too many repeats to send around, reports are shuffled by id.
    """
    spark = envelopes.sparkSession
    if set(REPORT_PLACE) <= set(envelopes.columns):
        busy = envelopes.select(F.spark_partition_id().alias("task")).distinct().count()
        if busy >= spark.sparkContext.defaultParallelism:
            repeats = materialize(redelivered_places(envelopes), "redelivered")
            if repeats.count() <= MAX_SENT_REPEATS:
                once = envelopes.join(F.broadcast(repeats), REPORT_PLACE, "left_anti")
                return parse_in_place(once.select(*ENVELOPE_COLUMNS))
    return shuffled_reports(envelopes)


def shuffled_reports(envelopes: DataFrame) -> DataFrame:
    """``distinct_reports`` for rows from anywhere.

    Reports are hash-partitioned by id into the session's number of shuffle partitions; the
    deduplication reuses that partitioning, and because the count is explicit, adaptive
    execution does not merge this CPU-heavy stage into a few large tasks. The root is
    parsed inside the aggregate, which derived filters can't be pushed below.
    """
    n = int(envelopes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    aggs = [F.first(c).alias(c) for c in ENVELOPE_COLUMNS[1:]]
    aggs.append(F.first(J.parse_document(F.col("raw"))).alias(ROOT))
    return envelopes.select(*ENVELOPE_COLUMNS).repartition(n, "report_id").groupBy("report_id").agg(*aggs)


def with_root(reports: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the parsed VARIANT root (null when the text is not exactly one JSON value)."""
    return reports.withColumn(ROOT, J.parse_document(F.col(raw)))


def read_reports(envelopes: DataFrame) -> DataFrame:
    """Typed envelope per distinct report, with parsed_ok (root is an object) and n_sections."""
    df = distinct_reports(envelopes)
    root = F.col(ROOT)
    is_object = F.try_variant_get(root, "$", "map<string,variant>").isNotNull()
    results = J.as_array(J.field(root, "$.Results"))
    return df.select(
        *ENVELOPE_COLUMNS,
        F.coalesce(is_object, F.lit(False)).alias("parsed_ok"),
        F.when(is_object, F.coalesce(F.size(results), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_sections"),
    )


# ---------------------------------------------------------------- identity

def _first_string(root: Column, path: str) -> Column:
    return F.get(F.try_variant_get(root, path, "array<string>"), 0)


def with_resolved_identity(parsed: DataFrame) -> DataFrame:
    """Add resolved_name/tag/digest: name and tag from RepoTags[0], else ArtifactName (each
    independently); digest from ImageID, else RepoDigests[0] verbatim. Only meaningful for
    roots passing metadata_ok."""
    root = F.col(ROOT)
    df = parsed.withColumns({
        "_repo_tag": _first_string(root, "$.Metadata.RepoTags"),
        "_artifact": F.try_variant_get(root, "$.ArtifactName", "string"),
    })
    df = with_image_ref(df, "_repo_tag", "_tag_name", "_tag_tag")
    df = with_image_ref(df, "_artifact", "_art_name", "_art_tag")
    df = df.withColumns({
        "resolved_name": first_non_empty(F.col("_tag_name"), F.col("_art_name")),
        "resolved_tag": first_non_empty(F.col("_tag_tag"), F.col("_art_tag")),
        "resolved_digest": first_non_empty(
            F.try_variant_get(root, "$.Metadata.ImageID", "string"),
            _first_string(root, "$.Metadata.RepoDigests"),
        ),
    })
    return df.drop("_repo_tag", "_artifact", "_tag_name", "_tag_tag", "_art_name", "_art_tag")


def _override(value: Column, override: Column) -> Column:
    return F.when(override.isNotNull() & (override != ""), override).otherwise(value)


def with_identity(parsed: DataFrame) -> DataFrame:
    """Add resolved identity (before overrides), the final identity and reject_reason."""
    root = F.col(ROOT)
    df = with_resolved_identity(parsed.withColumns({
        "_json_ok": root.isNotNull(),
        "_meta_ok": F.coalesce(J.metadata_ok(root), F.lit(False)),
    }))
    df = df.withColumns({
        "image_name": trim_space(_override(F.col("resolved_name"), F.col("image_override"))),
        "image_tag": _override(F.col("resolved_tag"), F.col("tag_override")),
        "image_digest": _override(F.col("resolved_digest"), F.col("digest_override")),
    })
    reason = (
        F.when(~F.col("_json_ok") & (F.octet_length("raw") > J.MAX_DOCUMENT_BYTES), F.lit(REJECT_TOO_LARGE))
        .when(~F.col("_json_ok"), F.lit(REJECT_INVALID_JSON))
        .when(~F.col("_meta_ok"), F.lit(REJECT_INVALID_METADATA))
        .when(F.col("image_name") == "", F.lit(REJECT_MISSING_IMAGE_NAME))
    )
    return df.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def prepare_reports(envelopes: DataFrame) -> DataFrame:
    """Distinct reports, parsed once, with identity and validation columns."""
    return with_identity(distinct_reports(envelopes))


def validate_reports(envelopes: DataFrame) -> DataFrame:
    """report_id, ingested_at, accepted and the reason of each rejection."""
    return outcomes(prepare_reports(envelopes))


def outcomes(prepared: DataFrame) -> DataFrame:
    """The outcome columns of prepared reports."""
    return prepared.select("report_id", "ingested_at", "accepted", "reject_reason")


def quarantine(prepared: DataFrame) -> DataFrame:
    """Rejected reports with their raw text and reason."""
    return prepared.where(~F.col("accepted")).select("report_id", "ingested_at", "reject_reason", "raw")


def ingest_reject_summary(envelopes: DataFrame) -> DataFrame:
    """Distinct reports per outcome ('accepted' or the reject reason), with first and last arrival."""
    v = validate_reports(envelopes)
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED))
    return v.groupBy(outcome.alias("reject_reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reports"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def resolve_image_identity(envelopes: DataFrame) -> DataFrame:
    """Identity from the report's own fields, for reports passing the JSON and metadata checks."""
    p = prepare_reports(envelopes).where(F.col("_json_ok") & F.col("_meta_ok"))
    return p.select("report_id", F.col("resolved_name").alias("image_name"),
                    F.col("resolved_tag").alias("image_tag"), F.col("resolved_digest").alias("image_digest"))


def apply_identity_overrides(envelopes: DataFrame) -> DataFrame:
    """Identity after caller overrides, for reports passing the JSON and metadata checks."""
    p = prepare_reports(envelopes).where(F.col("_json_ok") & F.col("_meta_ok"))
    return p.select("report_id", "image_name", "image_tag", "image_digest")


def parse_image_refs(envelopes: DataFrame) -> DataFrame:
    """Every distinct non-empty ArtifactName or RepoTags[0] of well-typed reports, parsed."""
    p = distinct_reports(envelopes)
    root = F.col(ROOT)
    p = p.where(root.isNotNull() & F.coalesce(J.metadata_ok(root), F.lit(False)))
    refs = p.select(F.explode(F.array(
        F.try_variant_get(root, "$.ArtifactName", "string"),
        _first_string(root, "$.Metadata.RepoTags"),
    )).alias("ref")).where(F.col("ref").isNotNull() & (F.col("ref") != "")).distinct()
    return with_image_ref(refs, "ref", "image_name", "image_tag")


# ---------------------------------------------------------------- counts

def with_severity_counts(reports: DataFrame) -> DataFrame:
    """Add the five stored counts over every entry (no dedup); all zero when the counter's
    typing fails. Severity is trimmed and uppercased; anything unnamed is unknown."""
    root = F.col(ROOT)
    entries = F.flatten(F.transform(J.sections(root), J.entries))
    df = reports.withColumns({
        "_sev": F.transform(entries, lambda e: normalize_severity(F.try_variant_get(e, "$.Severity", "string"))),
        "_counts_ok": F.coalesce(J.counts_ok(root), F.lit(False)),
    })
    sev, ok = F.col("_sev"), F.col("_counts_ok")
    out: dict[str, Column] = {}
    named = 0
    for name in ["CRITICAL", "HIGH", "MEDIUM", "LOW"]:
        n = F.size(F.filter(sev, _equals(name)))
        out[COUNT_COLUMNS[name]] = n
        named = named + n
    out[COUNT_COLUMNS["UNKNOWN"]] = F.size(sev) - named
    return df.withColumns({k: F.when(ok, v).otherwise(F.lit(0)).cast("int") for k, v in out.items()}) \
        .drop("_sev", "_counts_ok")


def _equals(name: str):
    return lambda x: F.coalesce(x == F.lit(name), F.lit(False))


def count_severities(envelopes: DataFrame) -> DataFrame:
    p = with_severity_counts(prepare_reports(envelopes).where("accepted"))
    return p.select("report_id", *COUNT_COLUMNS.values())


# ---------------------------------------------------------------- findings

def finding_array(root: Column) -> Column:
    """ARRAY<STRUCT<cve_id, pkg_name, pkg_version, fixed_version, severity, title>> of a report's
    deduplicated findings in document order; empty when the extractor's typing fails.

    Entries without a VulnerabilityID or PkgName are skipped; of entries sharing the
    key VulnerabilityID|PkgName only the first is kept. The first occurrence is found
    by sorting on (key, section, entry) and keeping each key's head: O(n log n) per
    report, where a pairwise search would be quadratic in the report's size.
    """
    def entry_struct(section_pos: Column):
        def build(e: Column, entry_pos: Column) -> Column:
            cve, pkg = J.text(e, "$.VulnerabilityID"), J.text(e, "$.PkgName")
            return F.struct(
                F.concat(cve, F.lit("|"), pkg).alias("k"),
                section_pos.alias("sp"),
                entry_pos.alias("ep"),
                cve.alias("cve_id"),
                pkg.alias("pkg_name"),
                J.text(e, "$.InstalledVersion").alias("pkg_version"),
                J.text(e, "$.FixedVersion").alias("fixed_version"),
                normalize_severity(J.text(e, "$.Severity")).alias("severity"),
                J.text(e, "$.Title").alias("title"),
            )
        return build

    nested = F.transform(J.sections(root), lambda s, i: F.transform(J.entries(s), entry_struct(i)))
    keyed = F.filter(F.flatten(nested), lambda x: (x["cve_id"] != "") & (x["pkg_name"] != ""))
    ok = F.coalesce(J.findings_ok(root), F.lit(False))
    firsts = let(F.array_sort(keyed), _first_per_key)
    return F.when(ok, firsts).otherwise(F.array().cast(keyed_type()))


def keyed_type() -> str:
    return ("array<struct<k:string,sp:int,ep:int,cve_id:string,pkg_name:string,pkg_version:string,"
            "fixed_version:string,severity:string,title:string>>")


def _first_per_key(arr: Column) -> Column:
    """Keep elements whose predecessor in the (key, position)-sorted array has another key."""
    def head(x: Column, i: Column) -> Column:
        prev = F.get(arr, i - 1)
        return (i == 0) | F.coalesce(x["k"] != prev["k"], F.lit(True))

    return F.filter(arr, head)


FINDING_COLUMNS = ["cve_id", "pkg_name", "pkg_version", "fixed_version", "severity", "title"]


def findings_of(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per deduplicated finding of each report (needs the parsed root column)."""
    keep = keep or ["report_id"]
    staged = reports.select(*keep, finding_array(F.col(ROOT)).alias("_f"))
    return staged.select(*keep, F.inline("_f")).select(*keep, *FINDING_COLUMNS)


def extract_findings(envelopes: DataFrame) -> DataFrame:
    return findings_of(prepare_reports(envelopes).where("accepted"))


# ---------------------------------------------------------------- detail views of stored scans

def _str_array(root: Column, path: str) -> Column:
    arr = F.try_variant_get(root, path, "array<string>")
    return F.transform(F.coalesce(arr, F.array().cast("array<string>")), lambda x: F.coalesce(x, F.lit("")))


def _pkg_version(e: Column) -> Column:
    return first_non_empty(J.text(e, "$.InstalledVersion"), J.text(e, "$.PkgVersion"))


NORMALIZED_RESULTS_TYPE = (
    "array<struct<target:string,class:string,type:string,vulnerabilities:array<struct<"
    "cve_id:string,pkg_name:string,pkg_version:string,fixed_version:string,severity:string,title:string>>>>"
)


def normalized_report(root: Column) -> dict[str, Column]:
    """The known fields of a report, with '' and [] for missing values; the whole report
    is empty when any known field has a wrong JSON type."""
    ok = F.coalesce(J.full_report_ok(root), F.lit(False))

    def vuln(e: Column) -> Column:
        return F.struct(
            J.text(e, "$.VulnerabilityID").alias("cve_id"),
            J.text(e, "$.PkgName").alias("pkg_name"),
            _pkg_version(e).alias("pkg_version"),
            J.text(e, "$.FixedVersion").alias("fixed_version"),
            J.text(e, "$.Severity").alias("severity"),
            J.text(e, "$.Title").alias("title"),
        )

    def section(s: Column) -> Column:
        return F.struct(
            J.text(s, "$.Target").alias("target"),
            J.text(s, "$.Class").alias("class"),
            J.text(s, "$.Type").alias("type"),
            F.transform(J.entries(s), vuln).alias("vulnerabilities"),
        )

    values = {
        "artifact_name": J.text(root, "$.ArtifactName"),
        "artifact_type": J.text(root, "$.ArtifactType"),
        "image_id": J.text(root, "$.Metadata.ImageID"),
        "repo_tags": _str_array(root, "$.Metadata.RepoTags"),
        "repo_digests": _str_array(root, "$.Metadata.RepoDigests"),
        "results": F.transform(J.sections(root), section),
    }
    empty = {
        "artifact_name": F.lit(""), "artifact_type": F.lit(""), "image_id": F.lit(""),
        "repo_tags": F.array().cast("array<string>"), "repo_digests": F.array().cast("array<string>"),
        "results": F.array().cast(NORMALIZED_RESULTS_TYPE),
    }
    return {k: F.when(ok, values[k]).otherwise(empty[k]) for k in values}


def normalize_reports(scans: DataFrame) -> DataFrame:
    """One row per scan with its report rebuilt from the known fields only."""
    df = with_root(scans.select("id", "scan_result"), "scan_result")
    cols = normalized_report(F.col(ROOT))
    return df.select("id", *[c.alias(k) for k, c in cols.items()])


FINDING_VIEW_COLUMNS = [
    "scan_id", "section", "entry", "image_name", "image_tag", "target", "class", "type", "cve_id",
    "pkg_name", "pkg_version", "current_version", "fixed_version", "severity", "title",
]


def _decoded_scans(scans: DataFrame) -> DataFrame:
    df = with_root(scans.select("id", "image_name", "image_tag", "scan_result"), "scan_result")
    return df.withColumn("_view_ok", F.coalesce(F.col(ROOT).isNotNull() & J.view_ok(F.col(ROOT)), F.lit(False)))


def scan_findings(scans: DataFrame) -> DataFrame:
    """Every raw entry of every scan's report with its section fields, in document order.

    No dedup and no id requirement. Scans whose report the detail decoder refuses give
    no rows; ``scan_findings_rejects`` lists them. Rows are selected by the generator
    (a refused report has no sections to explode) rather than by a filter, which the
    optimizer would push below the parse and evaluate with the parse inlined.
    """
    df = _decoded_scans(scans)
    usable = F.when(F.col("_view_ok"), J.sections(F.col(ROOT))).otherwise(F.array().cast("array<variant>"))
    secs = df.select("id", "image_name", "image_tag", F.posexplode(usable).alias("section", "_s"))
    ents = secs.select("*", F.posexplode(J.entries(F.col("_s"))).alias("entry", "_e"))
    s, e = F.col("_s"), F.col("_e")
    pv = _pkg_version(e)
    return ents.select(
        F.col("id").alias("scan_id"), F.col("section").cast("int"), F.col("entry").cast("int"),
        "image_name", "image_tag",
        J.text(s, "$.Target").alias("target"), J.text(s, "$.Class").alias("class"),
        J.text(s, "$.Type").alias("type"),
        J.text(e, "$.VulnerabilityID").alias("cve_id"), J.text(e, "$.PkgName").alias("pkg_name"),
        pv.alias("pkg_version"), pv.alias("current_version"),
        J.text(e, "$.FixedVersion").alias("fixed_version"), J.text(e, "$.Severity").alias("severity"),
        J.text(e, "$.Title").alias("title"),
    )


def scan_findings_rejects(scans: DataFrame) -> DataFrame:
    """Scans whose stored report the detail view cannot decode (selected by a generator,
    as in ``scan_findings``)."""
    flag = F.when(~F.col("_view_ok"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return _decoded_scans(scans).select("id", "image_name", "image_tag", F.explode(flag).alias("_r")).select(
        F.col("id").alias("scan_id"), "image_name", "image_tag")


def report_state(scans: DataFrame, scan_id: str) -> DataFrame:
    """One row: whether a scan is ``unknown``, its report ``undecodable``, or its findings ``readable``."""
    found = _decoded_scans(scans.where(F.col("id") == F.lit(scan_id))).agg(F.max("_view_ok").alias("ok"))
    state = F.when(F.col("ok").isNull(), "unknown").when(F.col("ok"), "readable").otherwise("undecodable")
    return found.select(F.lit(scan_id).alias("scan_id"), state.alias("state"))


def scan_findings_filtered(scans: DataFrame, severity: str | None = None, package: str | None = None) -> DataFrame:
    """Raw entries whose Severity and PkgName equal the arguments ignoring case (no trimming)."""
    df = scan_findings(scans)
    if severity:
        df = df.where(equals_ignore_case(F.col("severity"), severity))
    if package:
        df = df.where(equals_ignore_case(F.col("pkg_name"), package))
    return df
