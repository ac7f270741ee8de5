"""Retention, migration, approximate counts and JSON exports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from scanfleet.operators import analytics as A
from scanfleet.operators import retention as RT
from scanfleet.plans import maintenance as M
from scanfleet.plans import stored
from scanfleet.sources.store import VersionedStore
from scanfleet.sources.tables import read_store
from tests.conftest import data_dir
from tests.helpers import T0, report, scans, vuln


def test_retention_policies_on_one_image(spark):
    # Scans 1, 72, 100 and 200 hours old; age 72 h; keep 3.
    now = T0
    rows = [(f"s{h}", "img", "t", "", report("img"), -60 * h) for h in (1, 72, 100, 200)]
    sc = scans(spark, rows)
    def deleted(policy_df):
        return {r.id for r in policy_df.where("deleted").collect()}
    age, keep = dt.timedelta(hours=72), 3
    assert deleted(RT.expire_by_age(sc, now, age)) == {"s100", "s200"}
    assert deleted(RT.expire_by_count(sc, keep)) == {"s200"}
    assert deleted(RT.expire_by_age_and_count(sc, now, age, keep)) == {"s200"}
    assert RT.choose_policy(dt.timedelta(0), 0) == RT.POLICY_NONE
    assert RT.choose_policy(None, 3) == RT.POLICY_COUNT


def test_apply_retention_rerun_deletes_nothing_more(spark, work_dir):
    folder = data_dir("sf0.01")
    first = M.apply_retention(spark, folder, store_root=work_dir).first()
    base = read_store(spark, folder)
    assert first.scans_deleted + first.scans_kept == base.scans.count()
    assert first.links_deleted + first.links_kept == base.links.count()
    written = VersionedStore(spark, work_dir).read()
    assert written.scans.count() == first.scans_kept and written.links.count() == first.links_kept
    assert written.catalog.count() == base.catalog.count()
    second = M.apply_retention(spark, folder, store_root=work_dir).first()
    assert second.scans_deleted == 0 and second.links_deleted == 0


def test_migrate_store_rerun_changes_nothing(spark, work_dir):
    folder = data_dir("sf0.01")
    first = sorted(tuple(r) for r in M.migrate_store(spark, folder, store_root=work_dir).collect())
    second = sorted(tuple(r) for r in M.migrate_store(spark, folder, store_root=work_dir).collect())
    assert first == second
    written = VersionedStore(spark, work_dir).read()
    keys = written.scans.where("image_digest != ''").groupBy("image_name", "image_digest").count()
    assert keys.where("count > 1").count() == 0
    triples = written.catalog.groupBy("cve_id", "pkg_name", "pkg_version").count()
    assert triples.where("count > 1").count() == 0
    assert written.links.groupBy("scan_id", "vulnerability_id").count().where("count > 1").count() == 0


def test_legacy_split_shares_ids_per_triple(spark, work_dir):
    links = M.normalize_legacy_findings(spark, data_dir("odd"), out_root=work_dir)
    per_triple = links.groupBy("cve_id", "pkg_name", "pkg_version").agg(F.countDistinct("vulnerability_id").alias("n"))
    assert per_triple.where("n != 1").count() == 0
    per_id = links.groupBy("vulnerability_id").agg(F.countDistinct("cve_id", "pkg_name", "pkg_version").alias("n"))
    assert per_id.where("n != 1").count() == 0


def test_approx_counts_within_bounds(spark):
    folder = data_dir("sf0.01")
    store = read_store(spark, folder)
    exact = {(r.cve_id, r.severity): r for r in A.top_cves(store.scans, store.links, store.catalog, limit=100)
             .collect()}
    full = A.cve_image_groups(A.current_scans(store.scans), store.links, store.catalog) \
        .groupBy("cve_id", "severity").agg(F.count(F.lit(1)).alias("n"), F.max("title").alias("title"),
                                           F.max("fixable").alias("fixable")).collect()
    approx = {(r.cve_id, r.severity): r for r in stored.approx_top_cves(spark, folder).collect()}
    assert set(approx) == {(r.cve_id, r.severity) for r in full}
    for r in full:
        a = approx[(r.cve_id, r.severity)]
        assert abs(a.approx_image_count - r.n) <= 0.05 * r.n
        assert a.title == r.title and a.fixable == r.fixable
    for key, r in exact.items():
        assert approx[key].title == r.title


def test_scan_documents(spark, work_dir):
    raw = report("nginx:1.25", image_id="sha256:x", tags=["nginx:1.25"],
                 results=[{"Target": "t", "Class": "", "Vulnerabilities": [vuln(fixed="", title="", ver="")]},
                          {"Target": "u"}])
    sc = scans(spark, [("s1", "nginx", "1.25", "sha256:x", raw, 0, 1, 2, 3, 4, 5),
                       ("s2", "bad", "", "", '{"Results": {"a": 1}}', 1)])
    from scanfleet.sources.export import scans_as_json
    docs = {r.id: json.loads(r.json) for r in scans_as_json(sc).collect()}
    d = docs["s1"]
    assert d["CreatedAt"] == "2026-04-20T10:00:00Z" and d["VulnHigh"] == 2 and d["ImageTag"] == "1.25"
    assert d["ScanResult"]["Metadata"] == {"ImageID": "sha256:x", "RepoTags": ["nginx:1.25"]}
    first, second = d["ScanResult"]["Results"]
    assert first == {"Target": "t", "Vulnerabilities": [{"VulnerabilityID": "CVE-1", "PkgName": "openssl",
                                                          "Severity": "HIGH"}]}
    assert second == {"Target": "u"}
    assert docs["s2"]["ScanResult"] == {"Metadata": {}}
    tops = M.export_top_cves_json(spark, data_dir("sf0.01"), out_dir=work_dir).orderBy("rank").collect()
    assert [r.rank for r in tops] == list(range(1, len(tops) + 1))
    assert set(json.loads(tops[0].json)) == {"CVEID", "Severity", "Title", "ImageCount", "Fixable"}
    lines = spark.read.text(f"{work_dir}/json").count()
    assert lines == len(tops)


def test_retention_on_an_ingest_store(spark, work_dir):
    from scanfleet.plans import ingest as P
    from scanfleet.sources.report_log import ReportLog
    from scanfleet.sources.tables import read_report_table
    folder = data_dir("sf0.001")
    store = ReportLog(spark, work_dir, folder)
    P.ingest_into(spark, read_report_table(spark, folder), store)
    before = store.read()
    counts = M.retain_ingest_store(spark, work_dir, folder).first()
    after = store.read()
    assert counts.scans_deleted + counts.scans_kept == before.scans.count() == \
        after.scans.count() + counts.scans_deleted
    assert after.links.count() == counts.links_kept
    assert after.catalog.count() == before.catalog.count()
    marked = RT.mark_expired(before.scans, stored.RETENTION_NOW, stored.RETENTION_AGE, stored.RETENTION_KEEP)
    assert {r.id for r in after.scans.collect()} == {r.id for r in marked.where("not deleted").collect()}
    again = M.retain_ingest_store(spark, work_dir, folder).first()
    assert again.scans_deleted == 0


def test_rebuilt_findings_match_the_links_and_stay_on_rerun(spark, work_dir):
    folder = data_dir("sf0.01")
    def rebuilt():
        return sorted(tuple(r) for r in M.rebuild_findings(spark, folder, work_dir).collect())
    first = rebuilt()
    assert first and rebuilt() == first
    base = read_store(spark, folder)
    stored_links = base.links.join(base.scans.select(F.col("id").alias("scan_id")), "scan_id", "left_semi")
    names = ["scan_id", "vulnerability_id", "severity", "fixed_version", "title"]
    written = VersionedStore(spark, work_dir).read()
    assert stored_links.select(*names).subtract(written.links.select(*names)).count() == 0
    assert base.catalog.subtract(written.catalog).count() == 0
