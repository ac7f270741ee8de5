"""The stored tables as DataFrames.

A folder holds one Parquet dataset per table: ``scan_store`` (scans),
``vuln_catalog`` (catalog), ``scan_links`` (links), ``legacy_findings`` and
``scan_reports`` (delivered report envelopes). Reads select the known columns
only, so Parquet column pruning applies from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet import schemas

SCANS_TABLE = "scan_store"
CATALOG_TABLE = "vuln_catalog"
LINKS_TABLE = "scan_links"
LEGACY_TABLE = "legacy_findings"
REPORTS_TABLE = "scan_reports"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def read_scans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCANS_TABLE, schemas.SCAN_COLUMNS)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_TABLE, schemas.CATALOG_COLUMNS)


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINKS_TABLE, schemas.LINK_COLUMNS)


def read_legacy_findings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEGACY_TABLE, schemas.LEGACY_COLUMNS)


def read_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Report envelopes, each with the file and the row number it is stored at."""
    reports = spark.read.parquet(table_path(folder, REPORTS_TABLE))
    places = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return reports.select(
        *[f.name for f in schemas.REPORT_ENVELOPE.fields],
        *[place.alias(name) for place, name in zip(places, schemas.REPORT_PLACE)])


@dataclass(frozen=True)
class Store:
    """The three stored tables of a deployment."""

    scans: DataFrame
    catalog: DataFrame
    links: DataFrame


def read_store(spark: SparkSession, folder: str) -> Store:
    return Store(read_scans(spark, folder), read_catalog(spark, folder), read_links(spark, folder))
