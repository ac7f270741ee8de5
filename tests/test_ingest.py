"""Batch merge semantics: serial-replay equivalence, idempotence, streams and day batches."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from scanfleet.operators import ingest as I
from scanfleet.plans import daily as D
from scanfleet.plans import ingest as P
from scanfleet.sources.report_log import ReportLog
from scanfleet.sources.tables import Store, read_report_table, read_store
from scanfleet.streaming import ingest as S
from tests.conftest import data_dir
from tests.helpers import envelopes, report, scans, vuln

SCAN_COLS = ["id", "image_name", "image_tag", "image_digest", "scan_result", "created_at",
             "vuln_critical", "vuln_high", "vuln_medium", "vuln_low", "vuln_unknown", "was_inserted"]


def empty_store(spark):
    return Store(I.with_version_columns(scans(spark, [])),
                 spark.createDataFrame([], "id string, cve_id string, pkg_name string, pkg_version string"),
                 spark.createDataFrame([], "scan_id string, vulnerability_id string, severity string, "
                                           "fixed_version string, title string"))


def table_rows(store: Store):
    return (sorted(tuple(r) for r in store.scans.select(*SCAN_COLS).collect()),
            sorted(tuple(r) for r in store.catalog.collect()),
            sorted(tuple(r) for r in store.links.collect()))


def test_digest_rescan_moves_tag_and_drops_links(spark):
    first = report("app:a", image_id="sha256:d1", results=[{"Vulnerabilities": [vuln("CVE-9", "zlib")]}])
    second = report("app:b", image_id="sha256:d1", results=[])
    result = I.apply_batch(empty_store(spark), envelopes(spark, [("r1", first, 0), ("r2", second, 5)]))
    s = result.scans.collect()
    assert len(s) == 1 and s[0].image_tag == "b" and s[0].was_inserted
    assert result.links.count() == 0
    assert result.catalog.count() == 1


def test_same_digest_under_two_names_is_two_scans(spark):
    rows = [("r1", report("a:1", image_id="sha256:d"), 0), ("r2", report("b:1", image_id="sha256:d"), 1)]
    assert I.apply_batch(empty_store(spark), envelopes(spark, rows)).scans.count() == 2


def test_stored_scan_keeps_id_and_late_report_loses(spark):
    stored = scans(spark, [("old-id", "app", "v0", "sha256:d", report("app:v0"), -100)])
    state = I.starting_store(Store(stored, empty_store(spark).catalog, empty_store(spark).links))
    newer = report("app:v2", image_id="sha256:d", results=[{"Vulnerabilities": [vuln("CVE-2", "b")]}])
    older = report("app:v1", image_id="sha256:d", results=[{"Vulnerabilities": [vuln("CVE-1", "a")]}])
    after_newer = I.apply_batch(state, envelopes(spark, [("r2", newer, 10)])).store()
    after_late = I.apply_batch(after_newer, envelopes(spark, [("r1", older, 5)])).store()
    s = after_late.scans.collect()
    assert [(r.id, r.image_tag, r.was_inserted) for r in s] == [("old-id", "v2", False)]
    assert {r.cve_id for r in after_late.catalog.collect()} == {"CVE-1", "CVE-2"}
    links = after_late.links.collect()
    assert len(links) == 1 and links[0].scan_id == "old-id"


def test_reports_without_digest_always_insert(spark):
    raw = report("app:1")
    rows = [("r1", raw, 0), ("r2", raw, 1), ("r2", raw, 1)]
    out = I.apply_batch(empty_store(spark), envelopes(spark, rows)).scans
    assert out.count() == 2 and out.where("was_inserted").count() == 2


def _committed(spark, root, folder):
    return table_rows(ReportLog(spark, root, folder).read())


def test_split_batches_and_rerun_equal_one_batch(spark, work_dir):
    folder = data_dir("sf0.001")
    reports = read_report_table(spark, folder)
    whole = f"{work_dir}/whole"
    P.ingest_into(spark, reports, ReportLog(spark, whole, folder))
    expected = _committed(spark, whole, folder)

    split = f"{work_dir}/split"
    ordered = reports.withColumn("_rank", F.percent_rank().over(Window.orderBy("ingested_at", "report_id")))
    for lo, hi in [(0.0, 0.3), (0.3, 0.7), (0.7, 1.01)]:
        part = ordered.where((F.col("_rank") >= lo) & (F.col("_rank") < hi)).drop("_rank")
        P.ingest_into(spark, part, ReportLog(spark, split, folder))
    assert _committed(spark, split, folder) == expected

    P.ingest_into(spark, reports, ReportLog(spark, whole, folder))
    assert _committed(spark, whole, folder) == expected


def test_stream_in_micro_batches_equals_batch(spark, work_dir):
    folder = data_dir("sf0.001")
    reports = read_report_table(spark, folder)
    whole = f"{work_dir}/whole"
    P.ingest_into(spark, reports, ReportLog(spark, whole, folder))

    # Deliver the rows in table order as several files, with a late report moved to the end.
    rows = reports.collect()
    inbox = f"{work_dir}/inbox"
    os.makedirs(inbox)
    late = sorted(rows, key=lambda r: (r.ingested_at, r.report_id))[:1]
    rest = [r for r in rows if r not in late]
    chunks = [rest[i:i + 12] for i in range(0, len(rest), 12)] + [late + late]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, reports.schema).coalesce(1).write.parquet(f"{inbox}/part{i:03d}")
    source = f"{work_dir}/source"
    os.makedirs(source)
    for i in range(len(chunks)):
        name = [f for f in os.listdir(f"{inbox}/part{i:03d}") if f.endswith(".parquet")][0]
        os.link(f"{inbox}/part{i:03d}/{name}", f"{source}/{i:03d}.parquet")

    store_root, ckpt = f"{work_dir}/stream", f"{work_dir}/ckpt"
    # Stop after two micro-batches, then restart from the checkpoint.
    q = S.start_ingest_stream(spark, source, store_root, folder, ckpt, available_now=False)
    while len(q.recentProgress) < 2:
        q.awaitTermination(1)
    q.stop()
    S.start_ingest_stream(spark, source, store_root, folder, ckpt).awaitTermination()
    assert _committed(spark, store_root, folder) == _committed(spark, whole, folder)


def test_day_batches_end_in_the_batch_state(spark, work_dir):
    folder = data_dir("sf0.001")
    days = D.ingest_daily_batches(spark, folder, work_dir).orderBy("day").collect()
    whole = f"{work_dir}/whole"
    P.ingest_into(spark, read_report_table(spark, folder), ReportLog(spark, whole, folder))
    final = ReportLog(spark, whole, folder).read()
    assert days[-1].scans_total == final.scans.count()
    assert days[-1].links_total == final.links.count()
    base = I.starting_store(read_store(spark, folder))
    rebuilt = D.state_after_day(spark, base, f"{work_dir}/log", days[-1].day)
    assert table_rows(Store(I.with_version_columns(rebuilt.scans), rebuilt.catalog, rebuilt.links)) == \
        table_rows(final)
    assert sum(d.accepted + d.rejected for d in days) == read_report_table(spark, folder).select("report_id") \
        .distinct().count()


def test_streams_with_their_own_checkpoints_share_a_store(spark, work_dir):
    # Made-up deliveries: both streams bring a new scan and the same rejected report.
    folder = data_dir("sf0.001")
    for name in ("a", "b"):
        rows = [(name, report(f"made-up/{name}:1", image_id=f"sha256:{name}")), ("bad", "not-json")]
        envelopes(spark, rows).write.parquet(f"{work_dir}/{name}")
        S.start_ingest_stream(spark, f"{work_dir}/{name}", f"{work_dir}/store", folder,
                              f"{work_dir}/ckpt-{name}").awaitTermination()
    store = ReportLog(spark, f"{work_dir}/store", folder)
    before = table_rows(store.read())
    added = store.read().scans.where("was_inserted").collect()
    assert sorted(s.last_report_id for s in added) == ["a", "b"]
    assert [(r.report_id, r.raw) for r in store.quarantine().collect()] == [("bad", "not-json")]
    # A new checkpoint delivers everything again, before and after the tables are compacted.
    for i in range(2):
        S.start_ingest_stream(spark, f"{work_dir}/a", f"{work_dir}/store", folder,
                              f"{work_dir}/ckpt-again-{i}").awaitTermination()
        assert table_rows(store.read()) == before
        assert store.quarantine().count() == 1
        assert table_rows(store.compact()) == before


def test_reports_that_arrive_during_compaction_are_kept(spark, work_dir):
    # Made-up deliveries: one arrives after the tables were read for the new version.
    folder = data_dir("sf0.001")
    store = ReportLog(spark, f"{work_dir}/store", folder)
    store.append(envelopes(spark, [("early", report("made-up/a:1", image_id="sha256:a"))]))
    deliveries = store.deliveries()
    merged = store.read(materialize=True, deliveries=deliveries)
    store.append(envelopes(spark, [("meanwhile", report("made-up/b:1", image_id="sha256:b"))]))
    store.commit(merged, deliveries)
    for _ in range(2):
        added = store.read().scans.where("was_inserted").collect()
        assert sorted(s.last_report_id for s in added) == ["early", "meanwhile"]
        store.compact()
    assert store.held() == store.deliveries()
