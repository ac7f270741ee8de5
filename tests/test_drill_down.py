"""Findings of one scan, pages of the scan history, the summary's values and JSON exports."""

from __future__ import annotations

import json

from scanfleet.operators import analytics as A
from scanfleet.operators import reports as R
from scanfleet.operators import scans as S
from scanfleet.plans import maintenance as M
from scanfleet.plans import stored
from scanfleet.sources.tables import read_scans
from tests.conftest import data_dir, rows_of
from tests.helpers import report, scans, vuln


def test_findings_of_one_scan(spark):
    raw = report("app", results=[{"Vulnerabilities": [vuln("CVE-1", sev="High"), vuln("CVE-2", sev="high ")]}])
    sc = scans(spark, [("good", "app", "1", "", raw, 0), ("bad", "app", "2", "", '{"Results": {"a": 1}}', 1)])
    one = R.scan_findings_filtered(S.scan_by_id(sc, "good"), "HIGH")
    assert [(r.scan_id, r.entry, r.cve_id) for r in one.collect()] == [("good", 0, "CVE-1")]
    states = {i: R.report_state(sc, i).first().state for i in ("good", "bad", "none")}
    assert states == {"good": "readable", "bad": "undecodable", "none": "unknown"}
    assert [r.scan_id for r in R.scan_findings_rejects(sc).collect()] == ["bad"]


def test_pages_join_to_the_whole_history(spark):
    folder = data_dir("sf0.01")
    whole = sorted(rows_of(stored.scans_by_image(spark, folder)), key=lambda r: r[-1])
    sc = read_scans(spark, folder)
    pages = []
    for offset in range(0, len(whole) + 1, 60):
        pages += sorted(rows_of(S.scans_by_image(sc, stored.REPORT_IMAGE, 60, offset)), key=lambda r: r[-1])
    assert pages == whole
    assert rows_of(S.scans_by_image(sc, stored.REPORT_IMAGE, 0)) == []


def test_summary_values(spark):
    sc = scans(spark, [
        ("old", "a", "1", "", "{}", 0, 9, 9, 9, 9, 9),
        ("a1", "a", "1", "", "{}", 1, 1, 0, 2, 0, 0),
        ("b1", "b", "1", "", "{}", 0, 0, 0, 3, 0, 0),
    ])
    catalog = spark.createDataFrame([("v1", "CVE-1", "p", "1"), ("v2", "CVE-2", "p", "1")],
                                    "id string, cve_id string, pkg_name string, pkg_version string")
    links = spark.createDataFrame(
        [("old", "v2", "LOW", "", "gone"), ("a1", "v1", "MEDIUM", "", "x"), ("b1", "v1", "MEDIUM", "2", "y"),
         ("a1", "v2", "CRITICAL", "", "")],
        "scan_id string, vulnerability_id string, severity string, fixed_version string, title string")
    (row,) = rows_of(A.vulnerability_summary(sc, links, catalog))
    assert row == (2, 6, (("CRITICAL", 1), ("MEDIUM", 5)),
                   (("CVE-1", "MEDIUM", "y", 2, True), ("CVE-2", "CRITICAL", "", 1, False)))


def test_analytics_documents(spark, work_dir):
    folder = data_dir("sf0.001")
    docs = {}
    for r in M.export_analytics_json(spark, folder, work_dir).collect():
        docs.setdefault(r.dataset, []).append(json.loads(r.json))
    (summary,), (fixes,) = docs["summary"], docs["fixable_summary"]
    totals = stored.vulnerability_totals(spark, folder).first()
    assert (summary["TotalScans"], summary["TotalVulnerabilities"]) == (totals.total_scans, totals.total_vulnerabilities)
    assert set(summary["TopCVEs"][0]) <= {"CVEID", "Severity", "Title", "ImageCount", "Fixable"}
    assert len(docs["fixable_items"]) == fixes["Fixable"]
    assert all(d["FixedVersion"] for d in docs["fixable_items"])
    assert set(docs["trends"][0]) == {"Bucket", "Severity", "Count"} and docs["trends"][0]["Bucket"].endswith("00:00:00Z")
    assert {"CVEID", "ImageName", "ImageTag", "PkgName", "ScannedAt"} <= set(docs["affected_images"][0])
