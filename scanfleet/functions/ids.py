"""Deterministic identifiers.

New scans and catalog entries get ids derived from their natural key, so a
rerun or a replay of the same reports produces the same ids without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(kind: str, parts: list[Column]) -> Column:
    # A kind prefix and length-prefixed parts keep ("a|b", "c") and ("a", "b|c") apart.
    pieces: list[Column] = [F.lit(kind)]
    for p in parts:
        p = F.coalesce(p.cast("string"), F.lit(""))
        pieces += [F.lit("|"), F.length(p).cast("string"), F.lit(":"), p]
    return F.concat(*pieces)


def key_id(kind: str, *parts: Column) -> Column:
    """A UUID-shaped id: the first 128 bits of SHA-256 over the encoded key."""
    h = F.sha2(_encode(kind, list(parts)), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def scan_id_for_digest(image_name: Column, image_digest: Column) -> Column:
    return key_id("scan-digest", image_name, image_digest)


def scan_id_for_report(report_id: Column) -> Column:
    return key_id("scan-report", report_id)


def catalog_id(cve_id: Column, pkg_name: Column, pkg_version: Column) -> Column:
    return key_id("vuln", cve_id, pkg_name, pkg_version)
