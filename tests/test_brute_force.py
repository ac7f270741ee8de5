"""The report jobs agree with a plain-Python decoder on the whole test tables."""

from __future__ import annotations

import pytest

from scanfleet.operators import backfill as B
from scanfleet.operators import reports as R
from scanfleet.sources.tables import read_report_table, read_scans
from tests import brute_force as BF
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def decoded(request, spark):
    folder = data_dir(request.param)
    env = read_report_table(spark, folder)
    rows = {r.report_id: r for r in env.collect()}
    expected = {rid: BF.decode(rid, r.raw, r.image_override, r.tag_override, r.digest_override)
                for rid, r in rows.items()}
    return env, expected, folder


def test_validation(decoded):
    env, expected, _ = decoded
    got = {r.report_id: r.reject_reason for r in R.validate_reports(env).collect()}
    assert got == {k: v["reject_reason"] for k, v in expected.items()}


def test_identity(decoded):
    env, expected, _ = decoded
    got = {r.report_id: (r.image_name, r.image_tag, r.image_digest) for r in R.resolve_image_identity(env).collect()}
    assert got == {k: v["resolved"] for k, v in expected.items() if "resolved" in v}
    got = {r.report_id: (r.image_name, r.image_tag, r.image_digest) for r in R.apply_identity_overrides(env).collect()}
    assert got == {k: v["identity"] for k, v in expected.items() if "identity" in v}


def test_counts(decoded):
    env, expected, _ = decoded
    got = {r.report_id: tuple(r[1:]) for r in R.count_severities(env).collect()}
    assert got == {k: v["counts"] for k, v in expected.items() if v.get("reject_reason", "x") is None}


def test_findings(decoded):
    env, expected, _ = decoded
    got = sorted(tuple(r) for r in R.extract_findings(env).collect())
    want = sorted((k, *f) for k, v in expected.items() if v.get("reject_reason", "x") is None for f in v["findings"])
    assert got == want


def test_detail_view_and_backfill(decoded, spark):
    _, _, folder = decoded
    sc = read_scans(spark, folder)
    stored = sc.collect()
    want, rejects = [], set()
    for s in stored:
        rows = BF.view_rows(s.id, s.image_name, s.image_tag, s.scan_result)
        if rows is None:
            rejects.add(s.id)
        else:
            want.extend(rows)
    assert sorted(tuple(r) for r in R.scan_findings(sc).collect()) == sorted(want)
    assert {r.scan_id for r in R.scan_findings_rejects(sc).collect()} == rejects
    got = {r.id: tuple(r[6:11]) for r in B.backfill_severity_counts(sc).collect()}
    assert got == {s.id: BF.backfill_counts(s.scan_result) for s in stored}
