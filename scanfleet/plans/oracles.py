"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over views named after the stored tables
(``scan_store``, ``scan_links``, ``vuln_catalog``, ...), what the job of the same
name returns with its default parameters. The test suite runs them with DuckDB
as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("scanfleet.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
