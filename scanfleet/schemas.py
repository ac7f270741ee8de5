"""Schemas of the report envelope and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# One delivered report: its id, arrival time, raw JSON and optional caller overrides.
REPORT_ENVELOPE = StructType(
    _strings("report_id")
    + [StructField("ingested_at", TimestampType(), True)]
    + _strings("raw", "image_override", "tag_override", "digest_override")
)

# Where a report stands in the files of a report table.
REPORT_PLACE = ["_file", "_row"]

COUNT_FIELDS = ["vuln_critical", "vuln_high", "vuln_medium", "vuln_low", "vuln_unknown"]

# A stored scan: resolved identity, the report as stored, time of last ingest, five counts.
SCANS = StructType(
    _strings("id", "image_name", "image_tag", "image_digest", "scan_result")
    + [StructField("created_at", TimestampType(), True)]
    + [StructField(c, IntegerType(), True) for c in COUNT_FIELDS]
)
SCAN_COLUMNS = [f.name for f in SCANS.fields]

# The vulnerability catalog: one row per (CVE, package, installed version).
CATALOG = StructType(_strings("id", "cve_id", "pkg_name", "pkg_version"))
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# Links between scans and catalog entries, with per-scan severity, fix and title.
LINKS = StructType(_strings("scan_id", "vulnerability_id", "severity", "fixed_version", "title"))
LINK_COLUMNS = [f.name for f in LINKS.fields]

# Flat findings of scans stored before the catalog existed.
LEGACY_FINDINGS = StructType(
    _strings("id", "scan_id", "cve_id", "pkg_name", "pkg_version", "fixed_version", "severity", "title")
)
LEGACY_COLUMNS = [f.name for f in LEGACY_FINDINGS.fields]

# Bookkeeping columns of scans written by ingestion: the report that last set the
# scan (its arrival time and id decide which of two reports wins) and whether the
# scan was created by ingestion rather than taken from the starting store.
SCAN_VERSION_FIELDS = [
    StructField("last_ingested_at", TimestampType(), True),
    StructField("last_report_id", StringType(), True),
    StructField("was_inserted", BooleanType(), True),
]
