"""Delivered reports as envelope rows, from a report table or from raw JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.schemas import REPORT_ENVELOPE


def read_report_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One envelope row per file under ``path``, each file holding one report.

    The whole file is kept byte for byte as ``raw`` (``wholetext``); the file path is
    the ``report_id`` and its modification time the ``ingested_at``; files carry no
    caller overrides. An empty file has '' as ``raw``.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    files = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("report_id"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.col("value").alias("raw"),
    )
    empty = _empty_files(spark, reader.format("binaryFile").load(path))
    return files.unionByName(empty).select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ["image_override", "tag_override", "digest_override"]])


def _empty_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Empty files with their times. Scans skip them, so they are what a listing has beyond a scan."""
    names = [(name.replace("file:///", "file:/", 1),) for name in files.inputFiles()]  # as in a file's metadata
    listed = spark.createDataFrame(names, "report_id string")
    scanned = files.select(F.col("_metadata.file_path").alias("report_id"))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for row in listed.join(scanned, "report_id", "left_anti").toLocalIterator():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.report_id))
        found.append((row.report_id, file.getFileSystem(conf).getFileStatus(file).getModificationTime()))
    times = spark.createDataFrame(found, "report_id string, millis bigint")
    return times.select("report_id", F.timestamp_millis("millis").alias("ingested_at"), F.lit("").alias("raw"))


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes from JSON Lines files whose lines carry the envelope fields
    (report_id, ingested_at, raw and the optional overrides)."""
    return spark.read.schema(REPORT_ENVELOPE).json(path)
