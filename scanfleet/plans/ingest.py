"""Ingest jobs: merge delivered reports into a persisted store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.operators import ingest as I
from scanfleet.operators import reports as R
from scanfleet.session import materialize, new_work_dir, prepare_session
from scanfleet.sources.report_log import ReportLog
from scanfleet.sources.tables import read_report_table, read_scans, read_store


def ingest_into(spark: SparkSession, envelopes: DataFrame, store: ReportLog, delivery: str | None = None) -> str:
    """Add a batch of report envelopes to ``store``, rejected ones with their reason; returns the delivery's name."""
    prepare_session(spark)
    return store.append(envelopes, delivery)


def ingest_reports(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest every delivered report of ``tables_dir`` on top of its stored tables, write all
    three tables, and return the written scans with their link counts."""
    store = ReportLog(spark, store_root or new_work_dir(spark, "ingest"), tables_dir)
    ingest_into(spark, read_report_table(spark, tables_dir), store)
    return written_scans(store)


def written_scans(store: ReportLog) -> DataFrame:
    """Compact a store and return its scans with their link counts."""
    written = store.compact()
    return I.link_counts(written.scans, written.links).select(
        "id", "image_name", "image_tag", "image_digest", "created_at", "vuln_critical", "vuln_high",
        "vuln_medium", "vuln_low", "vuln_unknown", "was_inserted", "link_count")


# ------------------------------------------------------------ the merge steps on their own

def _batch(spark: SparkSession, tables_dir: str):
    prepare_session(spark)
    state = I.starting_store(read_store(spark, tables_dir))
    batch = I.prepare_batch(read_report_table(spark, tables_dir), materialize=True)
    return state, batch


def upsert_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, batch = _batch(spark, tables_dir)
    out = I.upsert_scans(state.scans, batch.accepted)
    return out.select(*I.SCAN_COLUMNS, "was_inserted")


def upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, batch = _batch(spark, tables_dir)
    return I.upsert_catalog(state.catalog, batch.findings)


def replace_scan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, batch = _batch(spark, tables_dir)
    scans = I.upsert_scans(state.scans, batch.accepted)
    catalog = I.upsert_catalog(state.catalog, batch.findings)
    return I.replace_scan_links(state.links, scans, batch.findings, catalog)


def upsert_tag_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, batch = _batch(spark, tables_dir)
    return I.upsert_tag_moves(state.scans, I.upsert_scans(state.scans, batch.accepted))


def report_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to the sender of every delivered report."""
    prepare_session(spark)
    parsed = I.parse_batch(read_report_table(spark, tables_dir)).drop("raw", "_findings")
    stored = I.starting_scans(read_scans(spark, tables_dir))
    return I.report_receipts(stored, materialize(parsed, "receipts"))


# ------------------------------------------------------------ report projections

def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_report_table(spark, tables_dir)


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_reports(_envelopes(spark, tables_dir))


def validate_reports(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The outcome of every report; rejected ones are written to ``quarantine_dir`` with text and reason."""
    folder = quarantine_dir or f"{new_work_dir(spark, 'quarantine')}/reports"
    prepared = R.prepare_reports(_envelopes(spark, tables_dir))
    # written once, as both results need the parsed reports; accepted texts stay behind
    text = F.when(~F.col("accepted"), F.col("raw")).alias("raw")
    checked = materialize(prepared.select("report_id", "ingested_at", "accepted", "reject_reason", text), "validated")
    R.quarantine(checked).write.parquet(folder)
    return R.outcomes(checked)


def ingest_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ingest_reject_summary(_envelopes(spark, tables_dir))


def parse_image_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_image_refs(_envelopes(spark, tables_dir))


def resolve_image_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_image_identity(_envelopes(spark, tables_dir))


def apply_identity_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.apply_identity_overrides(_envelopes(spark, tables_dir))


def count_severities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_severities(_envelopes(spark, tables_dir))


def extract_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.extract_findings(_envelopes(spark, tables_dir))
