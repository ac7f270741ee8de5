"""Data steps that bring an older store up to the current schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.functions import json_types as J
from scanfleet.functions.ids import catalog_id
from scanfleet.functions.severity import COUNT_COLUMNS
from scanfleet.operators.ordering import first_per_group, newest_first
from scanfleet.schemas import SCAN_COLUMNS

_NAMED = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def _stored_severities(root: Column) -> Column:
    """Uppercased Severity text of every entry, as the database backfill reads it.

    Results and each section's Vulnerabilities count only when they are arrays,
    so a bad section is skipped alone. A non-string Severity counts as its JSON
    text; a null or missing one (or a non-object entry) yields null.
    """
    def section_array(s: Column) -> Column:
        return J.elements(J.field(s, "$.Vulnerabilities"))

    def severity(e: Column) -> Column:
        raw = J.field(e, "$.Severity")
        as_text = F.coalesce(F.try_variant_get(raw, "$", "string"), F.to_json(raw))
        return F.when(~J.is_absent(raw), F.upper(as_text))

    entries = F.flatten(F.transform(J.sections(root), section_array))
    return F.transform(entries, severity)


def backfill_severity_counts(scans: DataFrame) -> DataFrame:
    """Recompute the five counts from scan_result: no trimming, and an entry without
    Severity counts nowhere."""
    staged = scans.withColumn("_root", J.parse_document(F.col("scan_result")))
    staged = staged.withColumn("_sev", _stored_severities(F.col("_root")))
    sev = F.col("_sev")

    def is_named(name: str):
        return lambda x: x == F.lit(name)

    counts = {COUNT_COLUMNS[s]: F.size(F.filter(sev, is_named(s))) for s in _NAMED}
    counts[COUNT_COLUMNS["UNKNOWN"]] = F.size(F.filter(sev, lambda x: x.isNotNull() & ~x.isin(*_NAMED)))
    return staged.withColumns({k: v.cast("int") for k, v in counts.items()}).select(*SCAN_COLUMNS)


def dedupe_scans_by_digest(scans: DataFrame) -> DataFrame:
    """Keep the newest scan per (image_name, non-empty image_digest); scans without a digest stay.

    One window does both: a scan without a digest is its own group.
    """
    group = F.when(F.col("image_digest") == "", F.col("id"))
    return first_per_group(scans.withColumn("_solo", group), ["image_name", "image_digest", "_solo"],
                           newest_first()).drop("_solo")


def normalize_legacy_findings(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flat findings into (catalog, links).

    Catalog ids are hashes of the (cve_id, pkg_name, pkg_version) triple, so each
    legacy row finds its entry by computing the id; no join back is needed. The
    catalog is the distinct triples (an aggregate with map-side combining).
    """
    vid = catalog_id(F.col("cve_id"), F.col("pkg_name"), F.col("pkg_version"))
    catalog = legacy.select("cve_id", "pkg_name", "pkg_version").distinct().select(
        vid.alias("id"), "cve_id", "pkg_name", "pkg_version")
    links = legacy.select(
        "scan_id", vid.alias("vulnerability_id"), "cve_id", "pkg_name", "pkg_version",
        "severity", "fixed_version", "title",
    )
    return catalog, links
