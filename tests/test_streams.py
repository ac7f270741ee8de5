"""Validation quarantine and live totals under several micro-batches."""

from __future__ import annotations

import os

import pytest

from scanfleet.operators import analytics as A
from scanfleet.plans import ingest as P
from scanfleet.plans import stored
from scanfleet.sources.report_log import ReportLog
from scanfleet.sources.tables import read_report_table
from scanfleet.streaming import ingest as S
from tests.conftest import data_dir, rows_of
from tests.helpers import envelopes, report, vuln


def _deliver(spark, df_rows, schema, folder):
    """Write each group of rows as its own Parquet file (one micro-batch per file)."""
    os.makedirs(folder)
    for i, rows in enumerate(df_rows):
        staging = f"{folder}-staging/{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.link(f"{staging}/{name}", f"{folder}/{i:03d}.parquet")


def _micro_batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/commits"))


def test_quarantine_keeps_one_row_per_rejected_report(spark, work_dir):
    # Made-up deliveries: one rejected report is delivered again in a later file.
    env = envelopes(spark, [("good", report("nginx:1")), ("bad", "not-json", 1), ("blank", report(""), 2)])
    rows = {r.report_id: r for r in env.collect()}
    batches = [[rows["good"], rows["bad"]], [rows["blank"]], [rows["bad"]]]
    source = f"{work_dir}/inbox"
    _deliver(spark, batches, env.schema, source)
    quarantine, ckpt = f"{work_dir}/quarantine", f"{work_dir}/ckpt"
    S.start_validation_stream(spark, source, quarantine, ckpt).awaitTermination()
    got = sorted((r.report_id, r.reject_reason, r.raw) for r in spark.read.parquet(quarantine).collect())
    assert got == [("bad", "invalid_json", "not-json"), ("blank", "missing_image_name", rows["blank"].raw)]
    # A restart over the same files adds nothing.
    S.start_validation_stream(spark, source, quarantine, ckpt).awaitTermination()
    assert spark.read.parquet(quarantine).count() == 2


def test_live_totals_equal_batch_totals(spark, work_dir):
    folder = data_dir("sf0.001")
    reports = read_report_table(spark, folder)
    rows = reports.collect()
    source = f"{work_dir}/inbox"
    _deliver(spark, [rows[i:i + 15] for i in range(0, len(rows), 15)], reports.schema, source)
    totals_dir = f"{work_dir}/totals"
    S.start_ingest_stream(spark, source, f"{work_dir}/store", folder, f"{work_dir}/ckpt",
                          totals_dir=totals_dir).awaitTermination()
    per_batch = spark.read.parquet(totals_dir)
    assert per_batch.select("batch_id").distinct().count() == (len(rows) + 14) // 15
    last = per_batch.orderBy(per_batch.batch_id.desc()).first()

    whole = f"{work_dir}/whole"
    P.ingest_into(spark, reports, ReportLog(spark, whole, folder))
    expected = A.vulnerability_totals(A.current_scans(ReportLog(spark, whole, folder).read().scans)).first()
    assert tuple(last)[1:] == tuple(expected)


def test_alerts_name_the_earliest_report_of_a_new_critical_finding(spark, work_dir):
    # Made-up reports: a late one replaces the first, and one finding is known for its image.
    folder = data_dir("sf0.001")
    known = stored.cve_affected_images(spark, folder).first()
    old = vuln(stored.REPORT_CVE, known.pkg_name, sev="CRITICAL")
    new = vuln("CVE-NEW", sev=" critical ")
    env = envelopes(spark, [
        ("later", report("made-up/app:2", results=[{"Vulnerabilities": [new, vuln("CVE-LOW", sev="LOW")]}]), 5),
        ("known", report(known.image_name, results=[{"Vulnerabilities": [old]}]), 6),
        ("first", report("made-up/app:1", results=[{"Vulnerabilities": [new]}]), 1),
    ])
    rows = {r.report_id: r for r in env.collect()}
    _deliver(spark, [[rows["later"]], [rows["known"], rows["later"]], [rows["first"]]], env.schema, f"{work_dir}/inbox")
    found, ckpt = f"{work_dir}/found", f"{work_dir}/ckpt"
    for checkpoint in (ckpt, ckpt, f"{ckpt}-new"):
        S.start_critical_findings_stream(spark, f"{work_dir}/inbox", found, checkpoint).awaitTermination()
        alerts = S.new_critical_findings(spark, found, folder).collect()
        assert [(a.cve_id, a.report_id, a.image_tag) for a in alerts] == [("CVE-NEW", "first", "1")]


@pytest.mark.parametrize("job", [
    S.stream_vulnerability_totals,
    S.stream_validate_reports,
    S.stream_ingest,
    S.stream_new_critical_findings,
])
def test_a_backlog_of_small_files_is_one_micro_batch(spark, work_dir, job):
    folder, tables = data_dir("sf0.001"), f"{work_dir}/tables"
    os.makedirs(tables)
    for name in os.listdir(folder):
        if name != "scan_reports.parquet":
            os.symlink(f"{folder}/{name}", f"{tables}/{name}")
    reports = read_report_table(spark, folder)
    rows = reports.limit(9).collect()
    _deliver(spark, [rows[0::3], rows[1::3], rows[2::3]], reports.schema, f"{tables}/scan_reports.parquet")
    job(spark, tables, f"{work_dir}/job")
    assert _micro_batches(f"{work_dir}/job/checkpoint") == 1


def test_a_backlog_is_split_by_its_bytes(spark, work_dir, monkeypatch):
    monkeypatch.setattr(S, "BATCH_BYTES", 1)
    env = envelopes(spark, [("a", "not-json"), ("b", "{"), ("c", report(""))])  # made-up broken reports
    _deliver(spark, [[row] for row in env.collect()], env.schema, f"{work_dir}/inbox")
    S.start_validation_stream(spark, f"{work_dir}/inbox", f"{work_dir}/quarantine", f"{work_dir}/ckpt",
                              max_files_per_trigger=None).awaitTermination()
    assert _micro_batches(f"{work_dir}/ckpt") == 3
    assert spark.read.parquet(f"{work_dir}/quarantine").count() == 3
