"""Severity names, ranks and the count columns they map to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfleet.functions.text import strip_space, trim_space

# The five severity names in their report order, and the stored count column of each.
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN"]
COUNT_COLUMNS = {
    "CRITICAL": "vuln_critical",
    "HIGH": "vuln_high",
    "MEDIUM": "vuln_medium",
    "LOW": "vuln_low",
    "UNKNOWN": "vuln_unknown",
}
# Names of the summed totals in analytics output.
TOTAL_COLUMNS = {
    "CRITICAL": "critical",
    "HIGH": "high",
    "MEDIUM": "medium",
    "LOW": "low",
    "UNKNOWN": "unknown",
}


def normalize_severity(c: Column) -> Column:
    """Trim Unicode white space and uppercase, as findings are stored."""
    return F.upper(trim_space(c))


def severity_rank(c: Column) -> Column:
    """1 for CRITICAL .. 4 for LOW, 5 for any other value (exact match)."""
    rank = F.lit(5)
    for i, name in reversed(list(enumerate(SEVERITIES[:4], start=1))):
        rank = F.when(c == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def count_column_for(severity_argument: str) -> str:
    """Map a caller's severity argument to its stored count column.

    The argument is trimmed and uppercased; anything but the five names is an error.
    """
    name = strip_space(severity_argument).upper()
    if name not in COUNT_COLUMNS:
        raise ValueError(f"unknown severity {severity_argument!r}; expected one of {SEVERITIES}")
    return COUNT_COLUMNS[name]
