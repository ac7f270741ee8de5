"""What rescans would change, on small made-up tables."""

from __future__ import annotations

import pytest

from scanfleet.operators.exposure import preview_rescans
from scanfleet.schemas import CATALOG, LEGACY_FINDINGS, LINKS
from tests.helpers import scans


@pytest.fixture()
def tables(spark, work_dir):
    """Scans, links, catalog and legacy findings as files, with repeated rows and nulls."""
    stored = [("old", "app", "1", "", "{}", 1), ("new", "web", "1", "", "{}", 5), ("new", "web", "1", "", "{}", 5),
              ("first", "web", "1", "", "{}", 0), ("untagged", "app", None, "", "{}", 2)]
    links = [("old", "v1", " low ", "", ""), ("new", "v1", "critical", "2", ""), ("new", "v1", "critical", "2", ""),
             ("new", "v2", "HIGH", "", ""), ("untagged", "v1", None, None, ""), (None, "v2", "HIGH", "", "")]
    catalog = [("v1", "CVE-1", "ssl", "1"), ("v2", "CVE-2", "ssl", "1")]
    legacy = [
        ("old", "CVE-1", "ssl", "1", "1.1", "HIGH"), ("old", "CVE-3", "ssl", "1", "", "LOW"),
        ("old", "CVE-4", "zip", "", "", "LOW"), ("old", None, "tar", "1", "", "LOW"), ("old", "CVE-9", "tar", "2", "", "LOW"),
        ("new", "CVE-3", "ssl", "1", "", "LOW"), ("new", "CVE-4", "zip", "", "1", "LOW"), ("new", "CVE-5", "zip", "", "", "LOW"),
        ("new", None, "tar", "1", "", "HIGH"), ("new", "CVE-9", "tar", "1", "", "LOW"), ("new", "CVE-8", None, "1", "", "LOW"),
        ("gone", "CVE-7", "ssl", "1", "", "LOW")]
    legacy = [(f"l{i}", *row, "") for i, row in enumerate(legacy)]
    frames = {"scans": scans(spark, stored), "links": spark.createDataFrame(links, LINKS),
              "catalog": spark.createDataFrame(catalog, CATALOG), "legacy": spark.createDataFrame(legacy, LEGACY_FINDINGS)}
    for name, frame in frames.items():
        frame.write.parquet(f"{work_dir}/{name}")
    return [spark.read.parquet(f"{work_dir}/{name}") for name in frames]


def test_rescans_with_repeated_rows_and_nulls(tables):
    found = preview_rescans(*tables).drop("image_name", "image_tag", "known_at").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("old", "CVE-1", "ssl", "1", "changed", "CRITICAL", "2", "LOW", ""),
        ("old", "CVE-2", "ssl", "1", "added", "HIGH", "", None, None),
        ("old", "CVE-4", "zip", "", "changed", "LOW", "1", "LOW", ""),
        ("old", None, "tar", "1", "added", "HIGH", "", None, None),
        ("untagged", "CVE-1", "ssl", "1", "changed", "CRITICAL", "2", None, None),
        ("untagged", "CVE-2", "ssl", "1", "added", "HIGH", "", None, None),
        ("untagged", "CVE-3", "ssl", "1", "added", "LOW", "", None, None),
    ]


def test_findings_are_joined_once(tables, work_dir):
    # what is left to do starts from the joined findings, not from the tables
    assert not [path for path in preview_rescans(*tables).inputFiles() if f"{work_dir}/" in path]
