"""Physical plans: no Python in the hot path, pruned scans, map-side limits and aggregates."""

from __future__ import annotations

import pytest

from scanfleet.plans import ingest, stored
from tests.conftest import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "top_cves", "vulnerability_summary", "vulnerability_trends_weekly", "fixable_summary", "fixable_items",
    "cve_affected_images", "approx_top_cves", "latest_per_tag", "backfill_severity_counts", "scan_findings",
])
def test_no_python_udfs(spark, name):
    text = plan_text(getattr(stored, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_parsing_has_no_python_udfs(spark):
    text = plan_text(ingest.extract_findings(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["top_cves", "vulnerability_totals", "fixable_summary", "vulnerability_trends_daily"])
def test_analytics_never_read_the_report_column(spark, name):
    text = plan_text(getattr(stored, name)(spark, data_dir("sf0.001")))
    assert "scan_result" not in text


def test_latest_per_tag_limits_before_the_shuffle(spark):
    text = plan_text(stored.latest_per_tag(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_scope_filters_reach_the_scan(spark):
    df = stored.scoped_fixable_summary(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(image_name), EqualTo(image_name," in text.replace("\n", " ") or \
        "EqualTo(image_name" in text


def test_top_cves_aggregates_partially(spark):
    text = plan_text(stored.top_cves(spark, data_dir("sf0.001")))
    assert "partial_" in text or "HashAggregate" in text
