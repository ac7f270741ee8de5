"""Continuous ingest with Structured Streaming.

Reports are read with ``readStream`` from a folder of envelope files (Parquet,
one or many files per delivery). Every micro-batch goes through
``foreachBatch`` into the log of an ingest store (``scanfleet.sources.report_log``),
whose readers merge it as a batch ingest would:

* progress is checkpointed by the stream, so a restarted query resumes after
  the last finished micro-batch;
* a micro-batch replayed after a failure changes nothing, and writes its totals again;
* micro-batch numbers play no part, so several streams can share a store;
* because a stored scan remembers the report that last set it, a late report
  never overrides a newer one, and the final tables equal the batch ingest of
  all reports, whatever the micro-batch split.

No watermark is used: a digest can be rescanned at any time, so no state may
be dropped; the state of the stream is the store itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanfleet.operators import analytics as A
from scanfleet.operators import reports as R
from scanfleet.operators.exposure import stored_findings
from scanfleet.schemas import REPORT_ENVELOPE
from scanfleet.session import materialize, new_work_dir, prepare_session
from scanfleet.plans.ingest import ingest_into, written_scans
from scanfleet.sources.report_log import ReportLog
from scanfleet.sources.tables import (
    REPORTS_TABLE,
    read_catalog,
    read_legacy_findings,
    read_links,
    read_scans,
    table_path,
)


#: Bytes of files in a micro-batch that is not limited by their number.
BATCH_BYTES = 1 << 30


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Envelope rows of the Parquet files under the folder ``source``, as a stream.

    ``source`` may also name a single Parquet file; its folder is then watched
    for files of that name only.

    Every micro-batch runs the same jobs, each with a task per shuffle partition, however few
    reports it holds. A backlog of many files is therefore read with ``max_files_per_trigger``
    None: a micro-batch then takes files up to ``BATCH_BYTES``, which all cores share.
    """
    reader = spark.readStream.schema(REPORT_ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


TOTALS = ("batch_id bigint, total_scans bigint, total_vulnerabilities bigint, critical bigint, high bigint, "
          "medium bigint, low bigint, unknown bigint")


class IngestBatches:
    """foreachBatch handler: add a micro-batch to the store, and the totals after it to ``totals_dir``.

    A batch can change the totals of its own images only. Their scans are read with and
    without the batch, and the difference is added to the totals before it. The first
    batch reads all scans once. A batch that runs again after a failure finds its own
    delivery by name, so it leaves it out as before and comes to the same totals.

    The totals follow one stream; what other writers change after its first batch is not in them.
    """

    def __init__(self, spark: SparkSession, store_root: str, base_tables_dir: str, totals_dir: str | None = None,
                 stream: str = ""):
        self.spark = spark
        self.store_root = store_root
        self.base_tables_dir = base_tables_dir
        self.totals_dir = totals_dir
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = ReportLog(spark, self.store_root, self.base_tables_dir)
        delivery = ingest_into(spark, batch, store, f"{self.stream}-{batch_id}" if self.stream else None)
        if self.totals_dir:
            self.add_totals(store, delivery, batch_id)

    def add_totals(self, store: ReportLog, delivery: str, batch_id: int) -> None:
        spark = store.spark
        before = None
        if store.tables.exists(self.totals_dir) and delivery not in store.held():
            earlier = spark.read.schema(TOTALS).parquet(self.totals_dir).where(F.col("batch_id") < batch_id)
            before = earlier.orderBy(F.col("batch_id").desc()).first()
        if before is None:
            totals = A.vulnerability_totals(A.current_scans(store.scans()))
        else:
            images = materialize(
                store.reports({delivery}).where("accepted").select("image_name").distinct(), "touched-images")
            after, without = (
                A.vulnerability_totals(A.current_scans(store.scans(images, left_out))) for left_out in (None, delivery))
            names = after.columns
            change = after.join(without.select(*[F.col(c).alias(f"old_{c}") for c in names]), how="cross")  # two single rows
            totals = change.select(*[(F.lit(before[c]) + F.col(c) - F.col(f"old_{c}")).alias(c) for c in names])
        totals.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*").coalesce(1) \
            .write.mode("append").parquet(self.totals_dir)


def stream_name(checkpoint: str) -> str:
    """A name for the stream that keeps its progress in this folder."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def start_ingest_stream(spark: SparkSession, source: str, store_root: str, base_tables_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = 1, available_now: bool = True,
                        totals_dir: str | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the source is drained."""
    prepare_session(spark)
    writer = report_stream(spark, source, max_files_per_trigger).writeStream \
        .foreachBatch(IngestBatches(spark, store_root, base_tables_dir, totals_dir, stream_name(checkpoint))) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


QUARANTINE = "report_id string, ingested_at timestamp, reject_reason string, raw string"


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_validation_stream(spark: SparkSession, source: str, quarantine_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start writing the rejected reports of arriving files to ``quarantine_dir``, each report once.

    Reports are parsed where they are read. Only rejected ones move on, to the state that
    remembers their ids on disk; neither accepted reports nor the quarantine are read again.
    """
    prepare_session(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reports = report_stream(spark, source, max_files_per_trigger).select(*R.ENVELOPE_COLUMNS)
    rejected = R.quarantine(R.with_identity(R.parse_in_place(reports))).dropDuplicates(["report_id"])
    writer = rejected.writeStream.format("parquet").option("path", quarantine_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


class CriticalFindingBatches:
    """foreachBatch handler: append a micro-batch's critical findings to a table."""

    def __init__(self, findings_dir: str):
        self.findings_dir = findings_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prepare_session(batch.sparkSession)
        accepted = R.prepare_reports(batch).where("accepted")
        found = R.findings_of(accepted, ["image_name", "image_tag", "ingested_at", "report_id"])
        found.where("severity = 'CRITICAL'").write.mode("append").parquet(self.findings_dir)


def start_critical_findings_stream(spark: SparkSession, source: str, findings_dir: str, checkpoint: str,
                                   max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Collect the critical findings of arriving reports until the source is drained."""
    prepare_session(spark)
    return report_stream(spark, source, max_files_per_trigger).writeStream \
        .foreachBatch(CriticalFindingBatches(findings_dir)).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


CRITICAL_FINDINGS = ("image_name string, image_tag string, ingested_at timestamp, report_id string, cve_id string, "
                     "pkg_name string, pkg_version string, fixed_version string, severity string, title string")


def new_critical_findings(spark: SparkSession, findings_dir: str, tables_dir: str) -> DataFrame:
    """Alerts so far: critical findings that no stored scan of their image has, each with the
    earliest report that brought it.

    Repeated rows of a replayed micro-batch and late reports are settled here, so the
    result does not depend on the order of arrival.
    """
    key = ["image_name", "cve_id", "pkg_name"]
    stored = stored_findings(read_links(spark, tables_dir), read_catalog(spark, tables_dir),
                             read_legacy_findings(spark, tables_dir))
    images = read_scans(spark, tables_dir).select(F.col("id").alias("scan_id"), "image_name")
    known = stored.join(images, "scan_id").select(*key).distinct()
    first = F.min(F.struct(F.col("ingested_at").alias("first_seen_at"), "report_id", "image_tag", "pkg_version",
                           "fixed_version", "title")).alias("first")
    found = spark.read.schema(CRITICAL_FINDINGS).parquet(findings_dir).groupBy(*key).agg(first)
    return found.join(known, key, "left_anti").select(*key, "first.*")


# ------------------------------------------------------------ jobs over a table folder

def _reports_source(tables_dir: str) -> str:
    return table_path(tables_dir, REPORTS_TABLE)


def stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the delivered reports into a new store on top of the stored tables; return the
    written scans with link counts once the stream is drained."""
    work = work_dir or new_work_dir(spark, "stream-ingest")
    q = start_ingest_stream(spark, _reports_source(tables_dir), f"{work}/store", tables_dir, f"{work}/checkpoint",
                            max_files_per_trigger=None)
    q.awaitTermination()
    return written_scans(ReportLog(spark, f"{work}/store", tables_dir))


def stream_validate_reports(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate streamed reports and return the quarantine once the stream is drained."""
    work = work_dir or new_work_dir(spark, "stream-validate")
    q = start_validation_stream(spark, _reports_source(tables_dir), f"{work}/quarantine", f"{work}/checkpoint",
                                max_files_per_trigger=None)
    q.awaitTermination()
    return spark.read.schema(QUARANTINE).parquet(f"{work}/quarantine")


def stream_vulnerability_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fleet totals kept current per micro-batch; returns the totals after the last one."""
    work = work_dir or new_work_dir(spark, "stream-totals")
    q = start_ingest_stream(spark, _reports_source(tables_dir), f"{work}/store", tables_dir,
                            f"{work}/checkpoint", max_files_per_trigger=None, totals_dir=f"{work}/totals")
    q.awaitTermination()
    totals = spark.read.schema(TOTALS).parquet(f"{work}/totals")
    return totals.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")


def stream_new_critical_findings(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Critical findings that the delivered reports bring to images that did not have them."""
    work = work_dir or new_work_dir(spark, "stream-critical")
    start_critical_findings_stream(spark, _reports_source(tables_dir), f"{work}/findings",
                                   f"{work}/checkpoint", max_files_per_trigger=None).awaitTermination()
    return new_critical_findings(spark, f"{work}/findings", tables_dir)
