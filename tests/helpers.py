"""Builders for small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from scanfleet.schemas import REPORT_ENVELOPE, SCANS

T0 = dt.datetime(2026, 4, 20, 10, 0, 0)


def report(name=None, tags=None, image_id=None, digests=None, results=None, **extra) -> str:
    doc: dict = {}
    if name is not None:
        doc["ArtifactName"] = name
    meta = {}
    if image_id is not None:
        meta["ImageID"] = image_id
    if tags is not None:
        meta["RepoTags"] = tags
    if digests is not None:
        meta["RepoDigests"] = digests
    if meta:
        doc["Metadata"] = meta
    if results is not None:
        doc["Results"] = results
    doc.update(extra)
    return json.dumps(doc)


def vuln(cve="CVE-1", pkg="openssl", ver="1.1.1", fixed="", sev="HIGH", title="t", **extra) -> dict:
    v = {"VulnerabilityID": cve, "PkgName": pkg, "InstalledVersion": ver, "FixedVersion": fixed,
         "Severity": sev, "Title": title}
    v.update(extra)
    return {k: x for k, x in v.items() if x is not None}


def envelopes(spark, rows):
    """rows: (report_id, raw) or (report_id, raw, minutes_after_T0[, image, tag, digest])."""
    out = []
    for r in rows:
        rid, raw = r[0], r[1]
        minutes = r[2] if len(r) > 2 else 0
        overrides = list(r[3:6]) + [None] * (3 - len(r[3:6]))
        out.append((rid, T0 + dt.timedelta(minutes=minutes), raw, *overrides))
    return spark.createDataFrame(out, REPORT_ENVELOPE)


def scans(spark, rows):
    """rows: (id, name, tag, digest, scan_result, minutes_after_T0[, counts...])."""
    out = []
    for r in rows:
        counts = list(r[6:11]) + [0] * (5 - len(r[6:11]))
        out.append((r[0], r[1], r[2], r[3], r[4], T0 + dt.timedelta(minutes=r[5]), *counts))
    return spark.createDataFrame(out, SCANS)
