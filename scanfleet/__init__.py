"""scanfleet: Spark jobs for container-image vulnerability scan analytics.

Scanner reports (JSON) are validated, parsed and merged into three tables --
scans, a vulnerability catalog and scan-to-catalog links -- and fleet-wide
questions are answered with DataFrame plans over those tables: current
severity totals, trends, the most widespread CVEs, exposure and fix
availability, scan history, retention and schema backfills.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst can push filters into Parquet scans,
prune columns and plan the shuffles.
"""

from scanfleet.session import prepare_session

__all__ = ["prepare_session"]
