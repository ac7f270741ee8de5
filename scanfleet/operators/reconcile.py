"""Stored scans beside their own reports: drill-down for many scans, and what doesn't match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.functions import json_types as J
from scanfleet.functions.text import equals_ignore_case, first_non_empty
from scanfleet.functions.versions import version_key
from scanfleet.operators.reports import ROOT, finding_array, parse_in_place, with_severity_counts
from scanfleet.schemas import COUNT_FIELDS

TRIPLE = ["cve_id", "pkg_name", "pkg_version"]


def _entries(root: Column) -> Column:
    """Every entry of a report in document order, with the fields of its section."""
    def entry(s: Column):
        def build(e: Column) -> Column:
            version = first_non_empty(J.text(e, "$.InstalledVersion"), J.text(e, "$.PkgVersion"))
            return F.struct(
                J.text(s, "$.Target").alias("target"), J.text(s, "$.Class").alias("class"),
                J.text(s, "$.Type").alias("type"), J.text(e, "$.VulnerabilityID").alias("cve_id"),
                J.text(e, "$.PkgName").alias("pkg_name"), version.alias("pkg_version"), version.alias("current_version"),
                J.text(e, "$.FixedVersion").alias("fixed_version"), J.text(e, "$.Severity").alias("severity"),
                J.text(e, "$.Title").alias("title"))
        return build

    return F.flatten(F.transform(J.sections(root), lambda s: F.transform(J.entries(s), entry(s))))


def lookup_findings(scan_ids: DataFrame, scans: DataFrame, severity: str = "", package: str = "") -> DataFrame:
    """The findings of each requested scan (``scan_id``, distinct), and whether it could be read.

    ``outcome`` is 'not_found' without such a scan, 'undecodable' if its report can't be
    decoded, else 'found', with or without matching items. Severity and package ignore case;
    '' matches all. A scan's findings stay in its own row, so only ids and results move.
    """
    def wanted(x: Column) -> Column:
        ok = F.lit(True)
        if severity:
            ok = ok & equals_ignore_case(x["severity"], severity)
        if package:
            ok = ok & equals_ignore_case(x["pkg_name"], package)
        return ok

    root = F.col(ROOT)
    readable = F.coalesce(root.isNotNull() & J.view_ok(root), F.lit(False))
    read = parse_in_place(scans.select("id", "image_name", "image_tag", "scan_result"), "scan_result").select(
        F.col("id").alias("scan_id"), "image_name", "image_tag", readable.alias("readable"),
        F.when(readable, F.filter(_entries(root), wanted)).alias("items"))
    outcome = F.when(F.col("readable").isNull(), "not_found").when(F.col("readable"), "found").otherwise("undecodable")
    return scan_ids.join(read, "scan_id", "left").select(
        "scan_id", outcome.alias("outcome"), "image_name", "image_tag",
        F.when(F.col("items").isNotNull(), F.size("items")).cast("bigint").alias("count"), "items")


def upgrade_targets(current: DataFrame) -> DataFrame:
    """For each package in each current image, the lowest version that clears all its fixable findings.

    A finding may name several fixed versions, one for each release line; the lowest above
    the installed one counts, or the lowest of all if none is above. The highest of these
    over a package's findings clears them all.
    """
    read = parse_in_place(current.select("image_name", "image_tag", "scan_result"), "scan_result")
    found = read.select("image_name", "image_tag", finding_array(F.col(ROOT)).alias("f")).select(
        "image_name", "image_tag", F.inline("f")).where("fixed_version <> ''")

    def keyed(version: Column) -> Column:
        return F.struct(version_key(version).alias("key"), version.alias("version"))

    fixes = F.transform(F.filter(F.split("fixed_version", r"[,\s]+"), lambda v: v != ""), keyed)
    found = found.withColumns({"fixes": fixes, "installed": version_key(F.col("pkg_version"))})
    above = F.array_min(F.filter("fixes", lambda v: v["key"] > F.col("installed")))
    return found.groupBy("image_name", "image_tag", "pkg_name", "pkg_version").agg(
        F.max(F.coalesce(above, F.array_min("fixes")))["version"].alias("target_version"),
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.array_sort(F.collect_set("cve_id")).alias("cves"))


def linked_triples(links: DataFrame, catalog: DataFrame, legacy: DataFrame) -> DataFrame:
    """Distinct (scan_id, cve_id, pkg_name, pkg_version) of the links and the legacy findings."""
    named = links.select("scan_id", F.col("vulnerability_id").alias("id")).join(catalog.select("id", *TRIPLE), "id")
    return named.select("scan_id", *TRIPLE).unionByName(legacy.select("scan_id", *TRIPLE)).distinct()


def reconcile_findings(scans: DataFrame, links: DataFrame, catalog: DataFrame, legacy: DataFrame) -> DataFrame:
    """For each scan, where the entries of its report went, and how its linked findings differ.

    Entries are unreadable (a wrong type hides all of them), without an id, repeated, or
    findings. ``missing`` findings are not linked; ``surplus`` links are in no report.
    """
    root = F.col(ROOT)
    counted = with_severity_counts(parse_in_place(scans.select("id", "scan_result", *[
        F.col(c).alias(f"stored_{c}") for c in COUNT_FIELDS]), "scan_result"))

    def no_id(e: Column) -> Column:
        return (J.text(e, "$.VulnerabilityID") == "") | (J.text(e, "$.PkgName") == "")

    every = F.flatten(F.transform(J.sections(root), J.entries))
    report = counted.select(
        F.col("id").alias("scan_id"),
        sum((F.col(f"stored_{c}") for c in COUNT_FIELDS), F.lit(0)).cast("bigint").alias("stored"),
        sum((F.col(c) for c in COUNT_FIELDS), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(J.findings_ok(root), F.lit(False)).alias("readable"),
        F.size(F.filter(every, no_id)).cast("bigint").alias("no_id"),
        F.transform(finding_array(root), lambda f: F.struct(*[f[c].alias(c) for c in TRIPLE])).alias("found"))
    linked = linked_triples(links, catalog, legacy).groupBy("scan_id").agg(F.collect_list(F.struct(*TRIPLE)).alias("linked"))
    both = report.join(linked, "scan_id", "left")
    has = F.coalesce("linked", F.array().cast(linked.schema["linked"].dataType))
    readable, kept = F.col("readable"), F.size("found").cast("bigint")
    without_id = F.when(readable, F.col("no_id")).otherwise(0)
    return both.select(
        "scan_id", "stored", "entries",
        F.when(readable, 0).otherwise(F.col("entries")).cast("bigint").alias("unreadable"),
        without_id.cast("bigint").alias("no_id"),
        F.when(readable, F.col("entries") - without_id - kept).otherwise(0).cast("bigint").alias("repeated"),
        kept.alias("findings"), F.size(has).cast("bigint").alias("linked"),
        F.size(F.array_except("found", has)).cast("bigint").alias("missing"),
        F.size(F.array_except(has, "found")).cast("bigint").alias("surplus"))
