"""Key and reference checks that Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose key occurs more than once (every copy counts)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("v"))


def _unmatched_rows(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    ref = other.select(F.col(other_key).alias(key))
    return df.select(key).join(ref, key, "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("v"))


def store_key_violations(scans: DataFrame, catalog: DataFrame, links: DataFrame) -> DataFrame:
    """One row per rule with the number of offending rows (0 when none)."""
    checks = {
        "scan_id_repeated": _repeated_rows(scans, ["id"]),
        "digest_key_repeated": _repeated_rows(scans.where(F.col("image_digest") != ""),
                                              ["image_name", "image_digest"]),
        "catalog_triple_repeated": _repeated_rows(catalog, ["cve_id", "pkg_name", "pkg_version"]),
        "link_repeated": _repeated_rows(links, ["scan_id", "vulnerability_id"]),
        "link_without_scan": _unmatched_rows(links, "scan_id", scans, "id"),
        "link_without_catalog": _unmatched_rows(links, "vulnerability_id", catalog, "id"),
    }
    rows = [df.select(F.lit(rule).alias("rule"), F.col("v").alias("violations")) for rule, df in checks.items()]
    return reduce(DataFrame.unionByName, rows)


def unreferenced_catalog_entries(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Catalog entries no link points to (for example after retention), so they can be compacted."""
    used = links.select(F.col("vulnerability_id").alias("id")).distinct()
    return catalog.join(used, "id", "left_anti")
