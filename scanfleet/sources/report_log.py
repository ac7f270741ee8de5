"""The ingest store: stored tables plus a log of the reports that arrived since.

``<root>/tables`` holds full versions of the three tables, and
``<root>/reports/delivery=<name>`` the parsed reports of one batch. A batch writes its own
rows and reads nothing. Readers merge the newest version with the deliveries that it does
not hold yet; ``compact`` writes that merge as the next version, which keeps reads short.

A version lists the deliveries it holds, so one that arrives while a version is being
written is merged by readers and held by the version after. A report's scan and findings
lie in one row, so a scan never appears without its links. Merging is idempotent: a batch
written twice changes nothing, and any number of jobs and streams can add at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfleet.operators import ingest as I
from scanfleet.operators.reports import keyed_type, quarantine
from scanfleet.sources.store import VersionedStore
from scanfleet.sources.tables import Store, read_store

PARSED = (
    "report_id string, ingested_at timestamp, raw string, image_override string, tag_override string, "
    "digest_override string, image_name string, image_tag string, image_digest string, accepted boolean, "
    "reject_reason string, vuln_critical int, vuln_high int, vuln_medium int, vuln_low int, vuln_unknown int, "
    f"new_id string, _key string, _findings {keyed_type()}"
)
DELIVERIES = "deliveries"
#: Image names that are given to the scan as values, so that it can skip files and row groups.
MAX_LISTED_IMAGES = 1000


def of_images(rows: DataFrame, images: DataFrame | None) -> DataFrame:
    """The rows of some images (``image_name``, distinct); all rows if none are given."""
    if images is None:
        return rows
    few = [r.image_name for r in images.limit(MAX_LISTED_IMAGES + 1).collect()]
    if len(few) <= MAX_LISTED_IMAGES:
        return rows.where(F.col("image_name").isin(few))
    return rows.join(images, "image_name", "left_semi").select(*rows.columns)


class ReportLog:
    def __init__(self, spark: SparkSession, root: str, tables_dir: str | None = None):
        """``tables_dir`` holds the tables to start from, needed until the first ``compact``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables_dir = tables_dir
        self.tables = VersionedStore(spark, f"{self.root}/tables")

    def _folder(self, delivery: str) -> str:
        return f"{self.root}/reports/delivery={delivery}"

    def deliveries(self) -> set[str]:
        """The names of all batches so far."""
        return {name.partition("=")[2] for name in self.tables.names(f"{self.root}/reports") if "=" in name}

    def held(self) -> set[str]:
        """The deliveries that the newest version of the tables holds."""
        version = self.tables.latest()
        if version is None:
            return set()
        return {r.delivery for r in self.spark.read.parquet(self.tables.path(version, DELIVERIES)).collect()}

    def reports(self, deliveries: set[str]) -> DataFrame:
        """Parsed reports, each once: a batch that was written twice has left equal rows."""
        if not deliveries:
            return self.spark.createDataFrame([], PARSED)
        folders = map(self._folder, sorted(deliveries))
        return self.spark.read.schema(PARSED).parquet(*folders).dropDuplicates(["report_id"])

    def append(self, envelopes: DataFrame, delivery: str | None = None) -> str:
        """Parse a batch of reports, add it to the log, and return the delivery's name.

        A delivery with a given ``delivery`` name that was completed before is left as it is.
        """
        delivery = delivery or uuid.uuid4().hex
        if not self.tables.exists(f"{self._folder(delivery)}/_SUCCESS"):
            I.parse_batch(envelopes).write.mode("append").parquet(self._folder(delivery))
        return delivery

    def _start(self) -> Store:
        version = self.tables.latest()
        if version is None:
            return I.starting_store(read_store(self.spark, self.tables_dir))
        return self.tables.read(version)

    def read(self, materialize: bool = False, deliveries: set[str] | None = None) -> Store:
        """The current tables, or those after the given deliveries.

        ``materialize`` writes the merged scans once, for use of all three tables.
        """
        new = (self.deliveries() if deliveries is None else deliveries) - self.held()
        return I.apply_prepared(self._start(), I.batch_from_parsed(self.reports(new)), materialize).store()

    def scans(self, images: DataFrame | None = None, without: str | None = None) -> DataFrame:
        """The current scans, of some images only, or as they would be without one delivery.

        A report changes scans of its own image only, so nothing else is read or merged.
        """
        base = self.tables.latest() is None
        stored = read_store(self.spark, self.tables_dir).scans if base else self.tables.read().scans
        stored = of_images(stored, images)
        if base:
            stored = I.starting_scans(stored)
        new = self.deliveries() - self.held() - {without}
        accepted = of_images(self.reports(new).where("accepted"), images).drop("_findings")
        return I.upsert_scans(stored, accepted).select(*I.STORED_SCAN_COLUMNS)

    def commit(self, store: Store, deliveries: set[str]) -> Store:
        """Write tables that hold the given deliveries as the next version, and return them."""
        names = self.spark.createDataFrame([(d,) for d in sorted(deliveries)], "delivery string").coalesce(1)
        return self.tables.read(self.tables.commit(store, extra={DELIVERIES: names}))

    def compact(self) -> Store:
        """Write the current tables as a new version and return them; batches may arrive meanwhile."""
        deliveries = self.deliveries()
        return self.commit(self.read(materialize=True, deliveries=deliveries), deliveries)

    def quarantine(self) -> DataFrame:
        """Every rejected report with its raw text and reason."""
        return quarantine(self.reports(self.deliveries()).where(~F.col("accepted")))
