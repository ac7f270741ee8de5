"""Persisted maintenance jobs: a retention pass, the schema migration, and exports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.functions.ids import catalog_id
from scanfleet.operators import analytics as A
from scanfleet.operators import backfill as B
from scanfleet.operators import reports as R
from scanfleet.operators import retention as RT
from scanfleet.operators.ingest import link_counts, upsert_catalog
from scanfleet.plans.stored import RETENTION_AGE, RETENTION_KEEP, RETENTION_NOW
from scanfleet.schemas import CATALOG_COLUMNS, COUNT_FIELDS, LINK_COLUMNS, SCAN_COLUMNS
from scanfleet.session import materialize, new_work_dir, prepare_session
from scanfleet.sources.export import (
    rows_as_json,
    scans_as_json,
    summary_as_json,
    top_cves_as_json,
    write_json_lines,
)
from scanfleet.sources.report_log import ReportLog
from scanfleet.sources.store import VersionedStore
from scanfleet.sources.tables import Store, read_legacy_findings, read_scans, read_store

TRIPLE = ["cve_id", "pkg_name", "pkg_version"]


# ------------------------------------------------------------ retention

def retention_pass(store: Store, now: datetime, age: timedelta | None, keep: int | None) -> tuple[Store, DataFrame]:
    """Surviving tables after one retention pass, and a one-row count of what went.

    The catalog is not changed. Links are removed only with their scan.
    """
    marked = RT.mark_expired(store.scans, now, age, keep)
    deleted = marked.where("deleted").select("id")
    scans = store.scans.join(deleted, "id", "left_anti")
    links = RT.cascade_delete_links(store.links, deleted)
    flags = marked.select(F.col("id").alias("scan_id"), "deleted")
    link_flags = store.links.select("scan_id").join(flags, "scan_id", "left")
    scan_counts = marked.agg(
        F.count_if("deleted").cast("bigint").alias("scans_deleted"),
        F.count_if(~F.col("deleted")).cast("bigint").alias("scans_kept"), F.lit(1).alias("_k"))
    link_counts_ = link_flags.agg(
        F.count_if(F.coalesce(F.col("deleted"), F.lit(False))).cast("bigint").alias("links_deleted"),
        F.count_if(~F.coalesce(F.col("deleted"), F.lit(False))).cast("bigint").alias("links_kept"),
        F.lit(1).alias("_k"))
    counts = scan_counts.join(link_counts_, "_k").drop("_k")
    return Store(scans, store.catalog, links), counts


def apply_retention(spark: SparkSession, tables_dir: str, now: datetime = RETENTION_NOW,
                    age: timedelta | None = RETENTION_AGE, keep: int | None = RETENTION_KEEP,
                    store_root: str | None = None) -> DataFrame:
    """Delete expired scans and their links, write the surviving tables as a new store
    version, and return scans_deleted, scans_kept, links_deleted and links_kept."""
    prepare_session(spark)
    store = VersionedStore(spark, store_root or new_work_dir(spark, "retention"))
    base = read_store(spark, tables_dir) if store.latest() is None else store.read()
    survivors, counts = retention_pass(base, now, age, keep)
    counts = materialize(counts, "retention-counts")
    store.commit(survivors)
    return counts


# ------------------------------------------------------------ migration

def normalize_legacy(legacy: DataFrame, catalog: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalog entries for the legacy triples and one link row per legacy row.

    Triples already in ``catalog`` keep its id; new ones get a hash id. The
    lookup joins distinct triples (one row per key on both sides), so a triple
    shared by many legacy rows does not skew it; the per-row mapping then needs
    no join when the triple is new, and only the distinct mapping otherwise.
    """
    triples = legacy.select(*TRIPLE).distinct()
    if catalog is None:
        mapping = triples.withColumn("vulnerability_id", catalog_id(*[F.col(c) for c in TRIPLE]))
    else:
        known = catalog.select(F.col("id").alias("known_id"), *TRIPLE)
        mapping = triples.join(known, TRIPLE, "left").select(
            *TRIPLE, F.coalesce("known_id", catalog_id(*[F.col(c) for c in TRIPLE])).alias("vulnerability_id"))
    new_catalog = mapping.select(F.col("vulnerability_id").alias("id"), *TRIPLE)
    rows = legacy.join(mapping, TRIPLE).select(
        "scan_id", "vulnerability_id", *TRIPLE, "severity", "fixed_version", "title")
    return new_catalog, rows


def normalize_legacy_findings(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split the legacy findings into a catalog and links, write both, return the links."""
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "legacy")
    catalog, links = B.normalize_legacy_findings(read_legacy_findings(spark, tables_dir))
    catalog.write.parquet(f"{root}/catalog")
    links.write.parquet(f"{root}/links")
    return spark.read.parquet(f"{root}/links")


def migrate(store: Store, legacy: DataFrame) -> Store:
    """Backfill zero counts, remove digest duplicates, and merge the legacy findings."""
    zero = sum((F.col(c) for c in COUNT_FIELDS), F.lit(0)) == 0
    refreshed = B.backfill_severity_counts(store.scans.where(zero))
    scans = store.scans.where(~zero).unionByName(refreshed)
    kept = B.dedupe_scans_by_digest(scans)
    removed = scans.select("id").join(kept.select("id"), "id", "left_anti")

    legacy_catalog, legacy_rows = normalize_legacy(legacy, store.catalog)
    added = legacy_catalog.join(store.catalog.select(*TRIPLE), TRIPLE, "left_anti")
    catalog = store.catalog.select(*CATALOG_COLUMNS).unionByName(added.select(*CATALOG_COLUMNS))
    legacy_links = legacy_rows.select(*LINK_COLUMNS).join(
        store.links.select("scan_id", "vulnerability_id"), ["scan_id", "vulnerability_id"], "left_anti")
    # findings of scans that an earlier run removed stay out
    legacy_links = legacy_links.join(kept.select(F.col("id").alias("scan_id")), "scan_id", "left_semi")
    links = store.links.select(*LINK_COLUMNS).unionByName(legacy_links)
    links = links.join(removed.select(F.col("id").alias("scan_id")), "scan_id", "left_anti")
    return Store(kept.select(*SCAN_COLUMNS), catalog, links)


def migrate_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Migrate the stored tables, write them as a store version, and return each
    resulting scan (without its report) with its number of links."""
    prepare_session(spark)
    store = VersionedStore(spark, store_root or new_work_dir(spark, "migrate"))
    base = read_store(spark, tables_dir) if store.latest() is None else store.read()
    store.commit(migrate(base, read_legacy_findings(spark, tables_dir)))
    written = store.read()
    return link_counts(written.scans, written.links)


def rebuild_findings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild counts, catalog and links of every stored scan from its report.

    Stored links are not read. Known catalog entries keep their id, used or not. The
    tables are written as a new version, and the links returned with their entries' names.
    """
    prepare_session(spark)
    store = VersionedStore(spark, store_root or new_work_dir(spark, "rebuild"))
    base = read_store(spark, tables_dir) if store.latest() is None else store.read()
    counted = R.with_severity_counts(R.with_root(base.scans.drop(*COUNT_FIELDS), "scan_result"))
    # written once, as scans, catalog and links all need the parsed reports
    scans = materialize(counted.select(*SCAN_COLUMNS, R.finding_array(F.col(R.ROOT)).alias("_findings")), "rebuilt")
    findings = scans.select(F.col("id").alias("scan_id"), F.inline("_findings"))
    catalog = upsert_catalog(base.catalog, findings)
    ids = catalog.groupBy(*TRIPLE).agg(F.min("id").alias("vulnerability_id"))
    store.commit(Store(scans.drop("_findings"), catalog.drop("is_new"), findings.join(ids, TRIPLE)))
    written = store.read()
    return written.links.join(written.catalog.withColumnRenamed("id", "vulnerability_id"), "vulnerability_id").select(
        "scan_id", "vulnerability_id", *TRIPLE, "severity", "fixed_version", "title")


# ------------------------------------------------------------ exports

def export_scans_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every scan as a JSON document (JSON Lines) and return id and document."""
    prepare_session(spark)
    folder = out_dir or new_work_dir(spark, "export-scans")
    docs = scans_as_json(read_scans(spark, tables_dir))
    docs.write.parquet(f"{folder}/by_id")
    written = spark.read.parquet(f"{folder}/by_id")
    write_json_lines(written, f"{folder}/json")
    return written


def export_top_cves_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fleet's top CVEs as JSON documents (JSON Lines) and return rank and document."""
    prepare_session(spark)
    folder = out_dir or new_work_dir(spark, "export-top-cves")
    store = read_store(spark, tables_dir)
    docs = top_cves_as_json(A.top_cves(store.scans, store.links, store.catalog))
    docs.write.parquet(f"{folder}/by_rank")
    written = spark.read.parquet(f"{folder}/by_rank")
    write_json_lines(written, f"{folder}/json")
    return written


def export_analytics_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary, trends, affected images and fixable findings as JSON Lines, in one
    folder per dataset, and return the documents."""
    prepare_session(spark)
    folder = f"{out_dir or new_work_dir(spark, 'export-analytics')}/json"
    store = read_store(spark, tables_dir)
    tables = (store.scans, store.links, store.catalog)
    current = A.current_scans(store.scans)
    docs = summary_as_json(A.vulnerability_summary(*tables))
    for dataset, rows in {
        "trends": A.vulnerability_trends(store.scans),
        "affected_images": A.affected_images(*tables),
        "fixable_summary": A.fixable_summary(store.scans, store.links),
        "fixable_items": A.fixable_rows(current, store.links, store.catalog),
    }.items():
        docs = docs.unionByName(rows_as_json(rows, dataset))
    docs.write.partitionBy("dataset").text(folder)
    return spark.read.text(folder).select("dataset", F.col("value").alias("json"))


def retain_ingest_store(spark: SparkSession, store_root: str, tables_dir: str | None = None,
                        now: datetime = RETENTION_NOW, age: timedelta | None = RETENTION_AGE,
                        keep: int | None = RETENTION_KEEP) -> DataFrame:
    """One retention pass over a store written by ingestion; returns the deletion counts.

    The surviving tables become the store's next version. ``tables_dir`` is needed
    for a store that was never compacted.
    """
    prepare_session(spark)
    store = ReportLog(spark, store_root, tables_dir)
    deliveries = store.deliveries()
    survivors, counts = retention_pass(store.read(materialize=True, deliveries=deliveries), now, age, keep)
    counts = materialize(counts, "retention-counts")
    store.commit(survivors, deliveries)
    return counts
