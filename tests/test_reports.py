"""Report parsing: identity, validation, counts, findings and detail views."""

from __future__ import annotations

from scanfleet.operators import backfill as B
from scanfleet.functions import json_types as J
from scanfleet.operators import reports as R
from scanfleet.sources.tables import read_report_table
from tests.conftest import data_dir
from tests.helpers import envelopes, report, scans, vuln

HEX = "a" * 64


def by_id(df, key="report_id"):
    return {r[key]: r for r in df.collect()}


def test_identity_cases(spark):
    rows = [
        ("r1", report("nginx:1.25", tags=["nginx:1.25"], image_id="sha256:abc123", digests=["nginx@sha256:def456"])),
        ("r2", report("nginx:1.25", tags=["registry.example.com/nginx:1.25-alpine"])),
        ("r3", report("alpine:3.19", digests=["alpine@sha256:fallback"])),
        ("r4", report("myimage")),
        ("r5", report("localhost:5000/myapp:v2")),
        ("r6", report(f"nginx@sha256:{HEX}")),
        ("r7", report(f"nginx:1.25@sha256:{HEX}")),
        ("r8", report("busybox:latest", image_id="", tags=[], digests=[])),
        ("r9", report("docker.io/library/nginx:1.25")),
        ("r10", report("nginx@sha256:def456")),
        ("r11", report("localhost:5000/MyApp")),
        ("r12", report("a:1", tags=["b"])),
        ("r13", report("  registry.example.com:5000/team/app:2.0 ")),
        ("r14", report("index.docker.io/team/app")),
        ("r15", report(HEX)),
    ]
    got = by_id(R.resolve_image_identity(envelopes(spark, rows)))
    expect = {
        "r1": ("nginx", "1.25", "sha256:abc123"),
        "r2": ("registry.example.com/nginx", "1.25-alpine", ""),
        "r3": ("alpine", "3.19", "alpine@sha256:fallback"),
        "r4": ("myimage", "", ""),
        "r5": ("localhost:5000/myapp", "v2", ""),
        "r6": ("nginx", "", ""),
        "r7": ("nginx", "1.25", ""),
        "r8": ("busybox", "latest", ""),
        "r9": ("nginx", "1.25", ""),
        "r10": ("nginx@sha256", "def456", ""),
        "r11": ("localhost:5000/MyApp", "", ""),
        "r12": ("b", "1", ""),
        "r13": ("registry.example.com:5000/team/app", "2.0", ""),
        "r14": ("team/app", "", ""),
        "r15": (HEX, "", ""),
    }
    for rid, (name, tag, digest) in expect.items():
        r = got[rid]
        assert (r.image_name, r.image_tag, r.image_digest) == (name, tag, digest), rid


def test_validation_reasons(spark):
    rows = [
        ("ok", report("nginx:1.25")),
        ("notjson", "not-json"),
        ("empty", ""),
        ("blank", "  \n "),
        ("truncated", '{"ArtifactName": "nginx'),
        ("trailing", report("nginx") + " x"),
        ("array_root", "[" + report("nginx") + "]"),
        ("number_name", '{"ArtifactName": 5}', 0, "nginx", "latest"),
        ("tags_string", '{"ArtifactName": "nginx", "Metadata": {"RepoTags": "nginx:1"}}'),
        ("tag_number", '{"ArtifactName": "nginx", "Metadata": {"RepoTags": [1]}}'),
        ("no_name", report(""),),
        ("no_name_override", report(""), 0, "nginx", "latest"),
        ("blank_override", report(""), 0, " \t　"),
        ("null_root", "null"),
        ("null_root_override", "null", 0, "nginx"),
        ("bad_results", '{"ArtifactName": "nginx", "Results": {"a": 1}}'),
        ("dup_keys", '{"ArtifactName": 5, "ArtifactName": "nginx"}'),
    ]
    got = by_id(R.validate_reports(envelopes(spark, rows)))
    expect = {
        "ok": None, "notjson": "invalid_json", "empty": "invalid_json", "blank": "invalid_json",
        "truncated": "invalid_json", "trailing": "invalid_json", "array_root": "invalid_metadata",
        "number_name": "invalid_metadata", "tags_string": "invalid_metadata", "tag_number": "invalid_metadata",
        "no_name": "missing_image_name", "no_name_override": None, "blank_override": "missing_image_name",
        "null_root": "missing_image_name", "null_root_override": None, "bad_results": None, "dup_keys": None,
    }
    for rid, reason in expect.items():
        assert got[rid].reject_reason == reason, rid
        assert got[rid].accepted == (reason is None), rid


def test_overrides_replace_and_trim_name(spark):
    rows = [("r", report("nginx:1.25", image_id="sha256:x"), 0, "　custom\t", " t ", "d")]
    r = R.apply_identity_overrides(envelopes(spark, rows)).first()
    assert (r.image_name, r.image_tag, r.image_digest) == ("custom", " t ", "d")


def test_redelivered_rows_count_once(spark):
    raw = report("nginx:1.25")
    df = envelopes(spark, [("r", raw), ("r", raw), ("s", raw)])
    assert R.validate_reports(df).count() == 2
    summary = {r.reject_reason: r.reports for r in R.ingest_reject_summary(df).collect()}
    assert summary == {"accepted": 2}


def test_counts_trim_and_default_unknown(spark):
    results = [{"Vulnerabilities": [vuln(sev=" high "), vuln(sev="NEGLIGIBLE"), vuln(sev=None), vuln(sev="critical"),
                                    vuln(sev="\tLow\n"), vuln(cve="", sev="medium ")]}]
    r = R.count_severities(envelopes(spark, [("r", report("n", results=results))])).first()
    assert (r.vuln_critical, r.vuln_high, r.vuln_medium, r.vuln_low, r.vuln_unknown) == (1, 1, 1, 1, 2)


def test_counts_zero_when_typing_fails(spark):
    bad_section = [{"Vulnerabilities": [vuln()]}, {"Vulnerabilities": {"x": 1}}]
    bad_title = [{"Vulnerabilities": [vuln(title=7)]}]
    bad_severity = [{"Vulnerabilities": [vuln(sev=3)]}]
    rows = [("section", report("n", results=bad_section)), ("title", report("n", results=bad_title)),
            ("severity", report("n", results=bad_severity)), ("results", '{"ArtifactName": "n", "Results": 1}')]
    got = by_id(R.count_severities(envelopes(spark, rows)))
    assert got["section"].vuln_high == 0
    assert got["title"].vuln_high == 1
    assert got["severity"].vuln_unknown == 0 and got["severity"].vuln_high == 0
    assert got["results"].vuln_unknown == 0
    findings = R.extract_findings(envelopes(spark, rows)).collect()
    assert findings == []


def test_findings_first_occurrence_in_document_order(spark):
    results = [
        {"Vulnerabilities": [vuln("CVE-2", "b", "1"), vuln("CVE-1", "a", "1", sev=" low "), None]},
        None,
        {"Vulnerabilities": [vuln("CVE-1", "a", "2"), vuln("CVE-3", ""), vuln(None, "x"), vuln("CVE-1", "A", "3")]},
    ]
    rows = R.extract_findings(envelopes(spark, [("r", report("n", results=results))])).collect()
    got = sorted((r.cve_id, r.pkg_name, r.pkg_version, r.severity) for r in rows)
    assert got == [("CVE-1", "A", "3", "HIGH"), ("CVE-1", "a", "1", "LOW"), ("CVE-2", "b", "1", "HIGH")]


def test_pkg_version_only_and_views(spark):
    raw = report("n", results=[{"Target": "t", "Class": "os-pkgs", "Type": "debian",
                                "Vulnerabilities": [vuln(ver=None, PkgVersion="9"), vuln(ver="1", PkgVersion="9")]}])
    f = R.extract_findings(envelopes(spark, [("r", raw)])).collect()
    assert [r.pkg_version for r in f] == [""]
    sc = scans(spark, [("s1", "n", "", "", raw, 0)])
    view = R.scan_findings(sc).orderBy("entry").collect()
    assert [(r.section, r.entry, r.pkg_version, r.current_version) for r in view] == [(0, 0, "9", "9"), (0, 1, "1", "1")]
    norm = R.normalize_reports(sc).first()
    assert [v.pkg_version for v in norm.results[0].vulnerabilities] == ["9", "1"]


def test_detail_view_rejects_bad_types(spark):
    good = report("n", tags=["n:1"], results=[{"Target": "t", "Vulnerabilities": [vuln(sev="High")]}])
    bad = report("n", results=[{"Target": 5, "Vulnerabilities": [vuln()]}])
    sc = scans(spark, [("good", "n", "1", "", good, 0), ("bad", "n", "", "", bad, 1)])
    assert [r.scan_id for r in R.scan_findings(sc).collect()] == ["good"]
    assert [r.scan_id for r in R.scan_findings_rejects(sc).collect()] == ["bad"]
    norm = by_id(R.normalize_reports(sc), "id")
    assert norm["bad"].results == [] and norm["bad"].artifact_name == ""
    assert norm["good"].repo_tags == ["n:1"]
    hits = R.scan_findings_filtered(sc, "high", "OPENSSL").collect()
    assert len(hits) == 1 and hits[0].severity == "High"
    assert R.scan_findings_filtered(sc, " high", "openssl").count() == 0


def test_backfill_rules_differ_from_ingest_counts(spark):
    results = [{"Vulnerabilities": [vuln(sev=" high "), vuln(sev="NEGLIGIBLE"), vuln(sev=None), vuln(sev="high"),
                                    vuln(sev=7)]},
               {"Vulnerabilities": {"not": "an array"}}]
    sc = scans(spark, [("s", "n", "", "", report("n", results=results), 0)])
    r = B.backfill_severity_counts(sc).first()
    assert (r.vuln_critical, r.vuln_high, r.vuln_medium, r.vuln_low, r.vuln_unknown) == (0, 1, 0, 0, 3)


def test_read_reports_envelope(spark):
    raw = report("n", results=[{}, {}])
    rows = [("r", raw), ("r", raw), ("bad", "[1]"), ("obj_results", '{"Results": {}}')]
    got = by_id(R.read_reports(envelopes(spark, rows)))
    assert len(got) == 3
    assert (got["r"].parsed_ok, got["r"].n_sections, got["r"].raw) == (True, 2, raw)
    assert (got["bad"].parsed_ok, got["bad"].n_sections) == (False, 0)
    assert (got["obj_results"].parsed_ok, got["obj_results"].n_sections) == (True, 0)


def test_parse_image_refs_distinct_untrimmed(spark):
    rows = [("a", report(" nginx:1 ", tags=["nginx:1"])), ("b", report("nginx:1")), ("c", '{"ArtifactName": 5}')]
    got = {r.ref: (r.image_name, r.image_tag) for r in R.parse_image_refs(envelopes(spark, rows)).collect()}
    assert got == {" nginx:1 ": ("nginx", "1"), "nginx:1": ("nginx", "1")}


def test_report_files_round_trip(spark, work_dir):
    from scanfleet.sources.reports import read_report_files
    docs = {"a.json": report("nginx:1.25", results=[{"Vulnerabilities": [vuln()]}]),
            "b.json": '{\n  "ArtifactName": "alpine:3.19"\n}\n', "c.json": "not-json", "empty.json": ""}
    for name, text in docs.items():
        with open(f"{work_dir}/{name}", "w") as fh:
            fh.write(text)
    env = read_report_files(spark, work_dir)
    got = {r.report_id.rsplit("/", 1)[-1]: r for r in env.collect()}
    assert {k: r.raw for k, r in got.items()} == docs
    reasons = {r.report_id.rsplit("/", 1)[-1]: r.reject_reason for r in R.validate_reports(env).collect()}
    assert reasons == {"a.json": None, "b.json": None, "c.json": "invalid_json", "empty.json": "invalid_json"}


def test_a_report_too_large_to_parse_has_its_own_reason(spark, monkeypatch):
    monkeypatch.setattr(J, "MAX_DOCUMENT_BYTES", 10)  # no test holds a document beyond the real limit
    rows = [("short", "not-json"), ("long", "not-json at all"), ("valid", report("nginx:1"))]
    got = {r.report_id: r.reject_reason for r in R.validate_reports(envelopes(spark, rows)).collect()}
    assert got == {"short": "invalid_json", "long": "report_too_large", "valid": None}


def test_large_report_tables_are_parsed_where_they_are_read(spark, work_dir):
    # As many files as cores and more, with redelivered rows in other files.
    folder = data_dir("sf0.01")
    table = spark.read.parquet(f"{folder}/scan_reports.parquet")
    files = 2 * spark.sparkContext.defaultParallelism
    table.union(table.limit(30)).repartition(files).write.parquet(f"{work_dir}/scan_reports.parquet")
    spread = read_report_table(spark, work_dir)
    counts = R.count_severities(spread)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Exchange RoundRobin" not in plan
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, R.count_severities(table).collect()))
    assert "Exchange hashpartitioning" in R.count_severities(table)._jdf.queryExecution().executedPlan().toString()


def test_report_lines_keep_envelope_fields(spark, work_dir):
    import json as _json
    from scanfleet.sources.reports import read_report_lines
    lines = [{"report_id": "r1", "ingested_at": "2026-04-20T10:00:00Z", "raw": report("nginx:1"),
              "image_override": "", "tag_override": None},
             {"report_id": "r2", "ingested_at": "2026-04-20T11:00:00Z", "raw": "[]"}]
    with open(f"{work_dir}/batch.jsonl", "w") as fh:
        fh.write("\n".join(_json.dumps(x) for x in lines) + "\n")
    env = read_report_lines(spark, f"{work_dir}/batch.jsonl")
    got = {r.report_id: r for r in env.collect()}
    assert got["r1"].raw == lines[0]["raw"] and got["r1"].image_override == ""
    assert got["r2"].image_override is None
    reasons = {r.report_id: r.reject_reason for r in R.validate_reports(env).collect()}
    assert reasons == {"r1": None, "r2": "invalid_metadata"}
