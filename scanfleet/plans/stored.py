"""Jobs over the stored tables: history, fleet analytics, retention and audits."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.operators import analytics as A
from scanfleet.operators import audit, exposure, reconcile, retention
from scanfleet.operators import reports as R
from scanfleet.operators import scans as S
from scanfleet.operators.backfill import backfill_severity_counts as _backfill
from scanfleet.operators.backfill import dedupe_scans_by_digest as _dedupe
from scanfleet.functions.text import strip_space
from scanfleet.session import materialize, prepare_session
from scanfleet.sources.tables import read_catalog, read_legacy_findings, read_links, read_scans

UTC = timezone.utc

# Parameters of the standard fleet report.
REPORT_IMAGE = "registry.build.test/platform/runtime-base"
REPORT_FROM = datetime(2025, 12, 1, tzinfo=UTC)
REPORT_TO = datetime(2026, 1, 31, tzinfo=UTC)
REPORT_CVE = "CVE-2025-4017"
REPORT_NOW = datetime(2026, 3, 1, tzinfo=UTC)
RETENTION_NOW = datetime(2026, 5, 1, tzinfo=UTC)
RETENTION_AGE = timedelta(hours=2160)
RETENTION_KEEP = 5


def _scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_scans(spark, tables_dir)


# ------------------------------------------------------------ history

def scans_by_tag(spark: SparkSession, tables_dir: str, tag: str = "latest") -> DataFrame:
    return S.scans_by_tag(_scans(spark, tables_dir), tag)


def scans_by_image(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE) -> DataFrame:
    return S.scans_by_image(_scans(spark, tables_dir), image)


def scans_by_image_severity(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE,
                            severity: str = " critical ") -> DataFrame:
    return S.scans_by_image_severity(_scans(spark, tables_dir), image, severity)


def page_scan_history(spark: SparkSession, tables_dir: str, tag: str = "latest", image: str = REPORT_IMAGE,
                      severity: str = " critical ", limit: int | None = 20, offset: int | None = 5) -> DataFrame:
    """The same page of three lookups: by tag, by image, and by image and severity."""
    scans = _scans(spark, tables_dir)
    pages = {
        "tag": S.scans_by_tag(scans, tag, limit, offset),
        "image": S.scans_by_image(scans, image, limit, offset),
        "image_severity": S.scans_by_image_severity(scans, image, severity, limit, offset),
    }
    first, *rest = (p.select(F.lit(name).alias("lookup"), "position", *scans.columns) for name, p in pages.items())
    for other in rest:
        first = first.unionByName(other)
    return first


def list_scans(spark: SparkSession, tables_dir: str, image: str | None = None, tag: str | None = None,
               limit: int | None = None, offset: int | None = None) -> DataFrame:
    return S.list_scans(_scans(spark, tables_dir), image, tag, limit, offset)


def paginate_scans(spark: SparkSession, tables_dir: str, limit: int | None = 25, offset: int | None = 50) -> DataFrame:
    return S.paginate_scans(_scans(spark, tables_dir), limit, offset)


def scan_by_id(spark: SparkSession, tables_dir: str, scan_id: str | None = None) -> DataFrame:
    """One scan by id; without an id, the newest scan (found by a bounded top-1, not collected)."""
    scans = _scans(spark, tables_dir)
    return S.scan_by_newest_id(scans) if scan_id is None else S.scan_by_id(scans, scan_id)


def scope_scans(spark: SparkSession, tables_dir: str, image: str | None = REPORT_IMAGE,
                start: datetime | None = REPORT_FROM, end: datetime | None = REPORT_TO) -> DataFrame:
    return S.scope_scans(_scans(spark, tables_dir), image, start, end)


def latest_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_per_tag(_scans(spark, tables_dir))


def latest_per_tag_bucket(spark: SparkSession, tables_dir: str, unit: str = "day") -> DataFrame:
    return S.latest_per_tag_bucket(_scans(spark, tables_dir), unit)


def latest_scan_by_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_scan_by_image(_scans(spark, tables_dir))


# ------------------------------------------------------------ analytics

def vulnerability_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.vulnerability_totals(A.current_scans(_scans(spark, tables_dir)))


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.severity_breakdown(A.vulnerability_totals(A.current_scans(_scans(spark, tables_dir))))


def vulnerability_summary(spark: SparkSession, tables_dir: str, image: str | None = None,
                          start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.vulnerability_summary(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir),
                                   image, start, end)


def scoped_vulnerability_summary(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE,
                                 start: datetime = REPORT_FROM, end: datetime = REPORT_TO) -> DataFrame:
    return vulnerability_summary(spark, tables_dir, image, start, end)


def vulnerability_trends_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.vulnerability_trends(_scans(spark, tables_dir), "day")


def vulnerability_trends_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.vulnerability_trends(_scans(spark, tables_dir), "week")


def scoped_vulnerability_trends(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE,
                                unit: str = " Week ", start: datetime = REPORT_FROM,
                                end: datetime = REPORT_TO) -> DataFrame:
    return A.vulnerability_trends(_scans(spark, tables_dir), unit, image, start, end)


def top_cves(spark: SparkSession, tables_dir: str, image: str | None = None, severity: str | None = None,
             limit: int | None = 10, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.top_cves(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir),
                      image, severity, limit, start, end)


def top_cves_by_severity(spark: SparkSession, tables_dir: str, severity: str = "critical",
                         limit: int = 100) -> DataFrame:
    return top_cves(spark, tables_dir, severity=severity, limit=limit)


def top_cves_for_image(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE,
                       limit: int = 250) -> DataFrame:
    return top_cves(spark, tables_dir, image=image, limit=limit)


def approx_top_cves(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.approx_top_cves(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir))


def fixable_summary(spark: SparkSession, tables_dir: str, image: str | None = None,
                    start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    return A.fixable_summary(_scans(spark, tables_dir), read_links(spark, tables_dir), image, start, end)


def scoped_fixable_summary(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE,
                           start: datetime = REPORT_FROM, end: datetime = REPORT_TO) -> DataFrame:
    return fixable_summary(spark, tables_dir, image, start, end)


def fixable_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.fixable_items(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir))


def scoped_fixable_items(spark: SparkSession, tables_dir: str, image: str = REPORT_IMAGE,
                         start: datetime = REPORT_FROM, end: datetime = REPORT_TO) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.fixable_items(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir), image, start, end)


def package_upgrade_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return exposure.package_upgrade_plan(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir))


def exposure_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = _scans(spark, tables_dir)
    findings = exposure.stored_findings(read_links(spark, tables_dir), read_catalog(spark, tables_dir),
                                        read_legacy_findings(spark, tables_dir))
    return exposure.exposure_periods(scans, findings)


def fix_backlog_by_age(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return exposure.fix_backlog_by_age(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir),
                                       read_legacy_findings(spark, tables_dir), now)


def scan_staleness(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    return exposure.scan_staleness(_scans(spark, tables_dir), now)


def fleet_posture_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.fleet_posture_daily(_scans(spark, tables_dir))


def cve_affected_images(spark: SparkSession, tables_dir: str, cve: str = REPORT_CVE) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.cve_affected_images(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir), cve)


# ------------------------------------------------------------ retention

def expire_by_age(spark: SparkSession, tables_dir: str, now: datetime = RETENTION_NOW,
                  age: timedelta = RETENTION_AGE) -> DataFrame:
    return retention.expire_by_age(_scans(spark, tables_dir), now, age)


def expire_by_count(spark: SparkSession, tables_dir: str, keep: int = RETENTION_KEEP) -> DataFrame:
    return retention.expire_by_count(_scans(spark, tables_dir), keep)


def expire_by_age_and_count(spark: SparkSession, tables_dir: str, now: datetime = RETENTION_NOW,
                            age: timedelta = RETENTION_AGE, keep: int = RETENTION_KEEP) -> DataFrame:
    return retention.expire_by_age_and_count(_scans(spark, tables_dir), now, age, keep)


def cascade_delete_links(spark: SparkSession, tables_dir: str, now: datetime = RETENTION_NOW,
                         age: timedelta = RETENTION_AGE, keep: int = RETENTION_KEEP) -> DataFrame:
    marked = retention.mark_expired(_scans(spark, tables_dir), now, age, keep)
    deleted = marked.where("deleted").select("id")
    return retention.cascade_delete_links(read_links(spark, tables_dir), deleted)


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.orphan_links(_scans(spark, tables_dir), read_links(spark, tables_dir))


def store_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.store_key_violations(_scans(spark, tables_dir), read_catalog(spark, tables_dir),
                                      read_links(spark, tables_dir))


# ------------------------------------------------------------ backfills

def backfill_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(_scans(spark, tables_dir))


def dedupe_scans_by_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedupe(_scans(spark, tables_dir))


# ------------------------------------------------------------ report views of stored scans

def normalize_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scan; the nested report flattened to columns (results stays nested)."""
    return R.normalize_reports(_scans(spark, tables_dir))


def scan_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scan_findings(_scans(spark, tables_dir))


def scan_findings_filtered(spark: SparkSession, tables_dir: str, severity: str = "high",
                           package: str = "LIBC6") -> DataFrame:
    return R.scan_findings_filtered(_scans(spark, tables_dir), severity, package)


def undecodable_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans that ``scan_findings`` leaves out, as their report cannot be decoded."""
    return R.scan_findings_rejects(_scans(spark, tables_dir))


def scan_vulnerabilities(spark: SparkSession, tables_dir: str, scan_id: str | None = None,
                         severity: str = " high ", package: str = "") -> DataFrame:
    """The findings of one scan, optionally of one severity or package.

    Without an id, the newest scan of the standard image with high findings is shown.
    ``operators.reports.report_state`` tells why a scan has no rows.
    """
    scans = _scans(spark, tables_dir)
    if scan_id is None:
        hits = scans.where((F.col("image_name") == REPORT_IMAGE) & (F.col("vuln_high") > 0))
        one = scans.join(F.broadcast(S.newest_scan_id(hits)), "id", "left_semi")
    else:
        one = S.scan_by_id(scans, strip_space(scan_id))
    return R.scan_findings_filtered(one, strip_space(severity), strip_space(package))


# ------------------------------------------------------------ fleet boards and audits

def image_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.image_exposure(_scans(spark, tables_dir))


def severity_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = _scans(spark, tables_dir)
    return A.severity_disagreements(scans, read_links(spark, tables_dir), read_catalog(spark, tables_dir))


def unreferenced_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return audit.unreferenced_catalog_entries(read_catalog(spark, tables_dir), read_links(spark, tables_dir))


def _all_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (_scans(spark, tables_dir), read_links(spark, tables_dir), read_catalog(spark, tables_dir),
            read_legacy_findings(spark, tables_dir))


def summarize_all_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vulnerability summary of the fleet and of every image."""
    scans = _scans(spark, tables_dir).drop("scan_result")
    current = materialize(S.latest_per_tag(scans), "current-scans")  # narrow, and needed by totals and CVEs
    return A.summarize_all_images(current, read_links(spark, tables_dir), read_catalog(spark, tables_dir))


def lookup_scan_findings(spark: SparkSession, tables_dir: str, scan_ids: DataFrame | None = None,
                         severity: str = "critical", package: str = "") -> DataFrame:
    """The findings of many scans at once; by default of every scan id that any stored table names."""
    scans, links, _, legacy = _all_tables(spark, tables_dir)
    if scan_ids is None:
        scan_ids = scans.select(F.col("id").alias("scan_id")).union(links.select("scan_id")).union(legacy.select("scan_id"))
    return reconcile.lookup_findings(scan_ids.distinct(), scans, strip_space(severity), strip_space(package))


def reconcile_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile_findings(*_all_tables(spark, tables_dir))


def remediation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.remediation_times(*_all_tables(spark, tables_dir))


def preview_rescans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure.preview_rescans(*_all_tables(spark, tables_dir))


def upgrade_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version to upgrade each package of each current image to."""
    return reconcile.upgrade_targets(S.latest_per_tag_narrow(_scans(spark, tables_dir)))
