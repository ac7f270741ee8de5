"""Days run over the store equal a plain replay, report by report and pass by pass."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from scanfleet.plans.daily_store import run_store_daily, tables_after
from scanfleet.sources.tables import read_report_table, read_store
from tests import brute_force as BF
from tests.conftest import data_dir, rows_of


def replay(folder_store, reports, age: dt.timedelta, keep: int):
    """Rows per day, and the scans and links left at the end."""
    scans, by_digest = {}, {}
    for s in sorted(folder_store.scans.collect(), key=lambda s: (s.created_at, s.id), reverse=True):
        key = (s.image_name, s.image_digest)
        if s.image_digest == "" or key not in by_digest:
            scans[s.id] = (s.image_name, s.created_at, "", s.id)
            if s.image_digest:
                by_digest[key] = s.id
    links = Counter(lk.scan_id for lk in folder_store.links.collect())
    delivered = sorted({r.report_id: r for r in reports}.values(), key=lambda r: (r.ingested_at, r.report_id))
    day, rows = delivered[0].ingested_at.date(), []
    while day <= delivered[-1].ingested_at.date():
        inserted = updated = 0
        for r in (r for r in delivered if r.ingested_at.date() == day):
            d = BF.decode(r.report_id, r.raw, r.image_override, r.tag_override, r.digest_override)
            if d["reject_reason"] is not None:
                continue
            name, _, digest = d["identity"]
            known = by_digest.get((name, digest)) if digest else None
            inserted, updated = inserted + (known is None), updated + (known is not None)
            scan = known or ("new", r.report_id)
            if digest:
                by_digest[name, digest] = scan
            scans[scan] = (name, r.ingested_at, r.report_id, str(scan))
            links[scan] = len(d["findings"])
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        images = {}
        for scan, (name, *order) in scans.items():
            images.setdefault(name, []).append((order, scan))
        gone = [scan for members in images.values() for (created, *_), scan in sorted(members, key=lambda m: m[0], reverse=True)[keep:]
                if created < midnight - age]
        lost = sum(links.pop(scan, 0) for scan in gone)
        for scan in gone:
            del scans[scan]
        by_digest = {key: scan for key, scan in by_digest.items() if scan in scans}
        rows.append((day, inserted, updated, len(gone), lost, len(scans), links.total()))
        day += dt.timedelta(days=1)
    return rows, Counter((name, created) for name, created, *_ in scans.values()), links.total()


@pytest.mark.parametrize(("scale", "days", "keep"), [("sf0.01", 90, 5), ("odd", 30, 1)])
def test_days_equal_replay(spark, work_dir, scale, days, keep):
    folder, age = data_dir(scale), dt.timedelta(days=days)
    want, scans, n_links = replay(read_store(spark, folder), read_report_table(spark, folder).collect(), age, keep)
    assert any(row[3] for row in want)
    got = run_store_daily(spark, folder, work_dir, age=age, keep=keep)
    assert sorted(rows_of(got)) == want
    left = tables_after(spark, folder, work_dir)
    assert Counter((s.image_name, s.created_at) for s in left.scans.select("image_name", "created_at").collect()) == scans
    assert left.links.count() == n_links


def test_stopping_and_going_on(spark, work_dir):
    folder = data_dir("sf0.001")
    whole = sorted(rows_of(run_store_daily(spark, folder, f"{work_dir}/whole")))
    parts = f"{work_dir}/parts"
    first = sorted(rows_of(run_store_daily(spark, folder, parts, through=whole[20][0])))
    assert first == whole[:21]
    # an interrupted run has left changes, but no days
    spark.createDataFrame([("x", whole[21][0])], "id string, day date").write.partitionBy("day").parquet(
        f"{parts}/deleted/run=interrupted")
    assert sorted(rows_of(run_store_daily(spark, folder, parts))) == whole
    assert sorted(rows_of(run_store_daily(spark, folder, parts))) == whole


def test_limits_of_retention(spark, work_dir):
    with pytest.raises(ValueError):
        run_store_daily(spark, data_dir("sf0.001"), work_dir, keep=0)
