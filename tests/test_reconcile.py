"""Receipts, drill-down for many scans, reconciliation and summaries against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scanfleet.functions.versions import version_key
from scanfleet.operators import reconcile
from scanfleet.operators.scans import latest_per_tag_narrow
from scanfleet.plans import ingest as P
from scanfleet.plans import stored
from scanfleet.sources.store import VersionedStore
from scanfleet.sources.tables import (
    Store,
    read_catalog,
    read_legacy_findings,
    read_links,
    read_report_table,
    read_scans,
    read_store,
)
from tests import brute_force as BF
from tests.conftest import data_dir, norm, rows_of
from tests.helpers import report, scans, vuln

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_receipts_equal_a_serial_replay(spark, scale):
    folder = data_dir(scale)
    known = {(s.image_name, s.image_digest): s.id
             for s in sorted(read_scans(spark, folder).collect(), key=lambda s: (s.created_at, s.id)) if s.image_digest}
    want, last = {}, {}
    reports = {r.report_id: r for r in read_report_table(spark, folder).collect()}
    for r in sorted(reports.values(), key=lambda r: (r.ingested_at, r.report_id)):
        d = BF.decode(r.report_id, r.raw, r.image_override, r.tag_override, r.digest_override)
        if d["reject_reason"]:
            want[r.report_id] = ("rejected", d["reject_reason"], None)
            continue
        name, _, digest = d["identity"]
        key = (name, digest) if digest else r.report_id
        want[r.report_id] = ("updated" if key in known else "created", None, d["identity"] + d["counts"])
        known.setdefault(key, ("new", key))
        last[key] = r.report_id
    got = P.report_receipts(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        outcome, reason, own = want[r.report_id]
        assert (r.outcome, r.reject_reason) == (outcome, reason)
        assert tuple(r)[4:12] == (own or (None,) * 8)
        assert r.is_current == (None if own is None else r.report_id in last.values())
    scans = {s.id: s.was_inserted for s in P.upsert_scans(spark, folder).collect()}
    created = Counter(r.scan_id for r in got if r.outcome == "created")
    assert created == Counter(i for i, inserted in scans.items() if inserted)
    assert all(r.scan_id in scans for r in got if r.outcome != "rejected")


@pytest.mark.parametrize("scale", SCALES)
def test_lookup_of_many_scans(spark, scale):
    folder = data_dir(scale)
    scans = {s.id: s for s in read_scans(spark, folder).collect()}
    links, legacy = read_links(spark, folder), read_legacy_findings(spark, folder)
    ids = set(scans) | {r.scan_id for t in (links, legacy) for r in t.select("scan_id").distinct().collect()}
    got = {r.scan_id: r for r in stored.lookup_scan_findings(spark, folder).collect()}
    assert set(got) == ids
    for i, row in got.items():
        if i not in scans:
            assert tuple(row)[1:] == ("not_found", None, None, None, None)
            continue
        s = scans[i]
        rows = BF.view_rows(s.id, s.image_name, s.image_tag, s.scan_result)
        if rows is None:
            assert tuple(row)[1:] == ("undecodable", s.image_name, s.image_tag, None, None)
            continue
        items = [r[5:] for r in rows if r[13].lower() == "critical"]
        assert (row.outcome, row["count"], [tuple(x) for x in row["items"]]) == ("found", len(items), items)


@pytest.mark.parametrize("scale", SCALES)
def test_reconciled_findings(spark, scale):
    folder = data_dir(scale)
    catalog = {c.id: (c.cve_id, c.pkg_name, c.pkg_version) for c in read_catalog(spark, folder).collect()}
    linked = defaultdict(set)
    for link in read_links(spark, folder).collect():
        if link.vulnerability_id in catalog:
            linked[link.scan_id].add(catalog[link.vulnerability_id])
    for f in read_legacy_findings(spark, folder).collect():
        linked[f.scan_id].add((f.cve_id, f.pkg_name, f.pkg_version))
    got = {r.scan_id: r for r in stored.reconcile_findings(spark, folder).collect()}
    scans = read_scans(spark, folder).collect()
    assert len(got) == len(scans)
    fields = ["VulnerabilityID", "PkgName", "InstalledVersion", "FixedVersion", "Severity", "Title"]
    for s in scans:
        d = BF.decode(s.id, s.scan_result, "any")
        found = {f[:3] for f in d["findings"]}
        entries, root = sum(d["counts"]), BF.load(s.scan_result)
        readable = BF.results_ok(root, [], fields)
        no_id = sum(not (BF.text(e, "VulnerabilityID") and BF.text(e, "PkgName")) for *_, e in BF.entries(root)) if readable else 0
        own = linked[s.id]
        assert tuple(got[s.id])[1:] == (
            s.vuln_critical + s.vuln_high + s.vuln_medium + s.vuln_low + s.vuln_unknown, entries,
            0 if readable else entries, no_id, entries - no_id - len(found) if readable else 0, len(found),
            len(own), len(found - own), len(own - found))


def test_summaries_of_all_images(spark):
    folder = data_dir("sf0.01")
    rows = {(r.scope, r.image_name): r for r in stored.summarize_all_images(spark, folder).collect()}
    images = {r.image_name for r in read_scans(spark, folder).select("image_name").distinct().collect()}
    assert set(rows) == {("fleet", "")} | {("image", name) for name in images}
    fleet = rows_of(stored.vulnerability_summary(spark, folder))[0]
    assert rows_of_one(rows["fleet", ""]) == fleet
    scans, links, catalog = read_scans(spark, folder), read_links(spark, folder), read_catalog(spark, folder)
    for image in [stored.REPORT_IMAGE, min(images), max(images)]:
        assert rows_of_one(rows["image", image]) == rows_of(
            stored.A.vulnerability_summary(scans, links, catalog, image=image))[0]
    for name in ("total_scans", "total_vulnerabilities"):
        assert sum(r[name] for (scope, _), r in rows.items() if scope == "image") == rows["fleet", ""][name]


def test_summaries_without_scans(spark):
    folder = data_dir("sf0.001")
    none = read_scans(spark, folder).where("false")
    rows = stored.A.summarize_all_images(none, read_links(spark, folder), read_catalog(spark, folder)).collect()
    assert [tuple(r) for r in rows] == [("fleet", "", 0, 0, [], [])]


def test_versions_sort_as_packages_do(spark):
    versions = ["1.0~rc1", "1.0", "1.0-1", "1.0.1", "1.2", "1.10", "2.36-9+deb12u4", "2.36-9+deb12u10", "1:0.1"]
    rows = spark.createDataFrame([(v,) for v in reversed(versions)], "v string")
    assert [r.v for r in rows.orderBy(version_key(rows.v)).collect()] == versions


def test_upgrade_targets(spark):
    # Made-up reports: one package with fixes on two release lines, one without a fix, and an old scan.
    found = [vuln("CVE-1", "a", "1.9", "1.10"), vuln("CVE-2", "a", "1.9", "1.8.5, 1.12, 2.0", sev="CRITICAL"),
             vuln("CVE-3", "a", "1.9"), vuln("CVE-4", "b", "1"), vuln("CVE-5", "c", "3", "2")]
    old = report("app", results=[{"Vulnerabilities": [vuln("CVE-9", "old", "1", "2")]}])
    sc = scans(spark, [("1", "app", "x", "", old, 0), ("2", "app", "x", "", report("app", results=[{"Vulnerabilities": found}]), 1)])
    got = sorted(tuple(r) for r in reconcile.upgrade_targets(latest_per_tag_narrow(sc)).collect())
    assert got == [("app", "x", "a", "1.9", "1.12", 2, 1, ["CVE-1", "CVE-2"]), ("app", "x", "c", "3", "2", 1, 0, ["CVE-5"])]


def test_a_lookup_reads_few_of_the_written_scans(spark, work_dir):
    folder = data_dir("sf0.01")
    store = VersionedStore(spark, work_dir)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.size", str(64 * 1024))  # small row groups, as the table is small
    try:
        base = read_store(spark, folder)
        written = store.read(store.commit(Store(base.scans.coalesce(1), base.catalog, base.links)))
    finally:
        conf.unset("parquet.block.size")
    some = base.scans.orderBy("id").first()
    for lookup in (written.scans.where(F.col("id") == some.id), written.scans.where(F.col("image_name") == some.image_name)):
        assert some.id in {r.id for r in lookup.collect()}
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < base.scans.count() / 2


def rows_of_one(row):
    return tuple(norm(x) for x in row[2:])
