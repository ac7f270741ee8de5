"""The set-wise merge equals applying the reports one by one, on the whole test tables."""

from __future__ import annotations

from collections import Counter

import pytest

from scanfleet.operators import ingest as I
from scanfleet.sources.tables import read_report_table, read_store
from tests import brute_force as BF
from tests.conftest import data_dir


def serial_replay(store_scans, store_links, catalog, reports):
    """Apply accepted reports one at a time in (ingested_at, report_id) order."""
    # Start from the stored scans deduplicated by (name, non-empty digest), newest kept.
    newest = {}
    scans = {}
    for s in sorted(store_scans, key=lambda s: (s.created_at, s.id), reverse=True):
        if s.image_digest != "":
            if (s.image_name, s.image_digest) in newest:
                continue
            newest[(s.image_name, s.image_digest)] = s.id
        scans[s.id] = {"image_name": s.image_name, "image_tag": s.image_tag, "image_digest": s.image_digest,
                       "scan_result": s.scan_result, "created_at": s.created_at,
                       "counts": (s.vuln_critical, s.vuln_high, s.vuln_medium, s.vuln_low, s.vuln_unknown),
                       "inserted": False}
    links = {}
    for lk in store_links:
        links.setdefault(lk.scan_id, []).append((lk.vulnerability_id, lk.severity, lk.fixed_version, lk.title))
    triples = {(c.cve_id, c.pkg_name, c.pkg_version): c.id for c in catalog}
    seen = set()
    for r in sorted(reports, key=lambda r: (r.ingested_at, r.report_id)):
        if r.report_id in seen:
            continue
        seen.add(r.report_id)
        d = BF.decode(r.report_id, r.raw, r.image_override, r.tag_override, r.digest_override)
        if d["reject_reason"] is not None:
            continue
        name, tag, digest = d["identity"]
        key = (name, digest)
        if digest and key in newest:
            sid = newest[key]
        else:
            sid = ("new", r.report_id) if not digest else ("new", name, digest)
            if digest:
                newest[key] = sid
            scans[sid] = {"inserted": True}
        scans[sid].update({"image_name": name, "image_tag": tag, "image_digest": digest, "scan_result": r.raw,
                           "created_at": r.ingested_at, "counts": d["counts"]})
        for f in d["findings"]:
            triples.setdefault(f[:3], ("new",) + f[:3])
        links[sid] = [(triples[f[:3]], f[4], f[3], f[5]) for f in d["findings"]]
    return scans, links, triples


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_serial_replay(spark, scale):
    folder = data_dir(scale)
    base = read_store(spark, folder)
    env = read_report_table(spark, folder)
    scans, links, triples = serial_replay(base.scans.collect(), base.links.collect(), base.catalog.collect(),
                                          env.collect())

    result = I.apply_batch(I.starting_store(base), env)
    got_scans = result.scans.collect()
    got_catalog = {(c.cve_id, c.pkg_name, c.pkg_version): c.id for c in result.catalog.collect()}

    # Map our ids for new scans and catalog entries onto the replay's symbolic ids.
    def sym(row):
        if not row.was_inserted:
            return row.id
        return ("new", row.image_name, row.image_digest) if row.image_digest else ("new", row.last_report_id)

    ids = {r.id: sym(r) for r in got_scans}
    assert len(ids) == len(set(ids.values()))
    assert {ids[r.id]: (r.image_name, r.image_tag, r.image_digest, r.scan_result, r.created_at,
                        (r.vuln_critical, r.vuln_high, r.vuln_medium, r.vuln_low, r.vuln_unknown), r.was_inserted)
            for r in got_scans} == \
        {k: (v["image_name"], v["image_tag"], v["image_digest"], v["scan_result"], v["created_at"], v["counts"],
             v["inserted"]) for k, v in scans.items()}

    assert set(got_catalog) == set(triples)
    cat_sym = {got_catalog[t]: (triples[t] if isinstance(triples[t], tuple) else got_catalog[t]) for t in triples}
    got_links = Counter((ids.get(lk.scan_id, lk.scan_id), cat_sym.get(lk.vulnerability_id, lk.vulnerability_id),
                         lk.severity, lk.fixed_version, lk.title) for lk in result.links.collect())
    want_links = Counter((sid, *lk) for sid, lks in links.items() for lk in lks)
    assert got_links == want_links
