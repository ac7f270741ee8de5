"""Merging a batch of reports into the stored tables.

A batch must give the same tables as applying its reports one by one in
``(ingested_at, report_id)`` order. That is computed set-wise:

* Each accepted report has a scan key: ``(image_name, image_digest)`` when it
  has a digest, else the report itself (a report without digest always makes
  a new scan).
* Per key only the last report counts (``row_number() = 1``, which Spark
  pre-filters on the map side, so a key with a huge share of reports costs
  one row per map task in the shuffle).
* The winners meet the stored scans in one full outer join on the key. A
  stored scan records the report that last set it (``last_ingested_at``,
  ``last_report_id``); a winner replaces it only when it is newer, so a late
  report, replayed batch or restarted stream never overwrites newer data.
* The catalog takes the triples of *all* accepted reports, superseded ones
  included; the links of a touched scan are replaced by the findings of its
  winning report.

New ids are hashes of the scan key or catalog triple (``scanfleet.functions.ids``),
so reruns and replays produce the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfleet.functions.ids import catalog_id, scan_id_for_digest, scan_id_for_report
from scanfleet.operators.backfill import dedupe_scans_by_digest
from scanfleet.operators.ordering import first_per_group
from scanfleet.operators.reports import (
    FINDING_COLUMNS,
    ROOT,
    finding_array,
    keyed_type,
    prepare_reports,
    quarantine,
    with_severity_counts,
)
from scanfleet.schemas import CATALOG_COLUMNS, COUNT_FIELDS, LINK_COLUMNS, SCAN_COLUMNS
from scanfleet.session import materialize as write_once
from scanfleet.sources.tables import Store

VERSION_COLUMNS = ["last_ingested_at", "last_report_id", "was_inserted"]
STORED_SCAN_COLUMNS = SCAN_COLUMNS + VERSION_COLUMNS
TRIPLE = ["cve_id", "pkg_name", "pkg_version"]


def with_version_columns(scans: DataFrame) -> DataFrame:
    """Scans of a store that was not written by ingestion: no report has set them yet."""
    present = set(scans.columns)
    out = scans
    if "last_ingested_at" not in present:
        out = out.withColumn("last_ingested_at", F.lit(None).cast("timestamp"))
    if "last_report_id" not in present:
        out = out.withColumn("last_report_id", F.lit(None).cast("string"))
    if "was_inserted" not in present:
        out = out.withColumn("was_inserted", F.lit(False))
    return out.select(*STORED_SCAN_COLUMNS)


def starting_scans(scans: DataFrame) -> DataFrame:
    """The scans a first ingest starts from: deduplicated by digest, and set by no report yet."""
    return with_version_columns(dedupe_scans_by_digest(scans))


def starting_store(store: Store) -> Store:
    """The state a first ingest starts from."""
    return Store(starting_scans(store.scans), store.catalog, store.links)


def scan_key(name: Column, digest: Column, scan_id: Column) -> Column:
    """Match key of a scan: its (name, digest) hash when it has a digest, else its id."""
    return F.when(digest != "", scan_id_for_digest(name, digest)).otherwise(F.concat(F.lit("id:"), scan_id))


@dataclass(frozen=True)
class Batch:
    """A batch of reports, parsed once."""

    prepared: DataFrame   # every distinct report with validation and identity columns
    accepted: DataFrame   # accepted reports with key, new id, counts and parsed root
    findings: DataFrame   # deduplicated findings of every accepted report

    @property
    def rejected(self) -> DataFrame:
        return quarantine(self.prepared)


PARSED_COLUMNS = ["report_id", "ingested_at", "raw", "image_override", "tag_override", "digest_override",
                  "image_name", "image_tag", "image_digest", "accepted", "reject_reason", *COUNT_FIELDS,
                  "new_id", "_key", "_findings"]


def parse_batch(envelopes: DataFrame) -> DataFrame:
    """Every distinct report parsed once: validation, identity, counts, scan key and the
    array of its deduplicated findings. The VARIANT root is dropped at the end, so the
    result can be checkpointed or written and read back without parsing again."""
    prepared = with_severity_counts(prepare_reports(envelopes))
    new_id = F.when(F.col("image_digest") != "", scan_id_for_digest(F.col("image_name"), F.col("image_digest"))) \
        .otherwise(scan_id_for_report(F.col("report_id")))
    prepared = prepared.withColumn("new_id", new_id).withColumns({
        "_key": scan_key(F.col("image_name"), F.col("image_digest"), F.col("new_id")),
        "_findings": F.when(F.col("accepted"), finding_array(F.col(ROOT))).otherwise(F.array().cast(keyed_type())),
    })
    return prepared.select(*PARSED_COLUMNS)


def batch_from_parsed(parsed: DataFrame) -> Batch:
    accepted = parsed.where("accepted")
    findings = accepted.select("report_id", F.inline("_findings")).select("report_id", *FINDING_COLUMNS)
    return Batch(parsed.drop("_findings"), accepted.drop("_findings"), findings)


def prepare_batch(envelopes: DataFrame, materialize: bool = False) -> Batch:
    """Parse a batch. With ``materialize`` the parsed rows are written once (under the
    session's checkpoint folder) so the three consumers do not parse again."""
    parsed = parse_batch(envelopes)
    if materialize:
        parsed = write_once(parsed, "parsed-batch")
    return batch_from_parsed(parsed)


def last_first() -> list[Column]:
    return [F.col("ingested_at").desc(), F.col("report_id").desc()]


def _newer(w_time: Column, w_id: Column, s_time: Column, s_id: Column) -> Column:
    """(w_time, w_id) sorts after (s_time, s_id); anything is newer than no marker."""
    return s_id.isNull() | (w_time > s_time) | ((w_time == s_time) & (w_id > s_id))


def upsert_scans(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Resulting scans after the batch, with bookkeeping columns.

    Extra columns: ``applied_report_id`` (the report that set the scan in this
    batch, null if untouched), ``status`` ('inserted', 'updated', 'unchanged')
    and ``reports_matched`` (accepted reports of the batch with this key).

    Only stored scans whose key occurs in the batch take part in the merge join.
    The rest are separated with an anti-join against the batch's keys, which
    adaptive execution broadcasts when the batch is small, so a micro-batch does
    not shuffle the whole store.
    """
    winners = first_per_group(accepted, ["_key"], last_first())
    matched = accepted.groupBy("_key").agg(F.count(F.lit(1)).alias("reports_matched"))
    w = winners.join(matched, "_key")
    s = stored.withColumn("_key", scan_key(F.col("image_name"), F.col("image_digest"), F.col("id")))
    keys = w.select("_key")
    untouched = s.join(keys, "_key", "left_anti").drop("_key").withColumns({
        "applied_report_id": F.lit(None).cast("string"),
        "status": F.lit("unchanged"),
        "reports_matched": F.lit(0).cast("bigint"),
    })
    s = s.join(keys, "_key", "left_semi")

    w = w.select("_key", *[F.col(c).alias("w_" + c) for c in w.columns if c != "_key"])
    s = s.select("_key", *[F.col(c).alias("s_" + c) for c in s.columns if c != "_key"])
    j = s.join(w, "_key", "full_outer")

    exists = F.col("s_id").isNotNull()
    take = F.col("w_report_id").isNotNull() & _newer(
        F.col("w_ingested_at"), F.col("w_report_id"), F.col("s_last_ingested_at"), F.col("s_last_report_id"))
    j = j.withColumn("_take", take)

    def pick(new: str, old: str) -> Column:
        return F.when(F.col("_take"), F.col(new)).otherwise(F.col(old))

    cols = {
        "id": F.coalesce(F.col("s_id"), F.col("w_new_id")),
        "image_name": pick("w_image_name", "s_image_name"),
        "image_tag": pick("w_image_tag", "s_image_tag"),
        "image_digest": pick("w_image_digest", "s_image_digest"),
        "scan_result": pick("w_raw", "s_scan_result"),
        "created_at": pick("w_ingested_at", "s_created_at"),
        **{c: pick("w_" + c, "s_" + c) for c in COUNT_FIELDS},
        "last_ingested_at": pick("w_ingested_at", "s_last_ingested_at"),
        "last_report_id": pick("w_report_id", "s_last_report_id"),
        "was_inserted": F.when(exists, F.col("s_was_inserted")).otherwise(F.lit(True)),
        "applied_report_id": F.when(F.col("_take"), F.col("w_report_id")),
        "status": F.when(~exists, F.lit("inserted")).when(F.col("_take"), F.lit("updated"))
        .otherwise(F.lit("unchanged")),
        "reports_matched": F.coalesce(F.col("w_reports_matched"), F.lit(0)).cast("bigint"),
    }
    merged = j.select(*[v.alias(k) for k, v in cols.items()])
    return merged.unionByName(untouched.select(*cols.keys()))


RECEIPT_IDENTITY = ["image_name", "image_tag", "image_digest", *COUNT_FIELDS]


def report_receipts(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """What became of each report: a scan created, a scan updated, or a rejection and its reason.

    A scan is created by the first of its reports, unless it was stored before, and the last
    one is current. Both are minima and maxima of a key, so a scan that is reported very
    often sends one row per task.
    """
    time = F.struct("ingested_at", "report_id")
    ends = parsed.where("accepted").groupBy("_key").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    keys = stored.select(scan_key(F.col("image_name"), F.col("image_digest"), F.col("id")).alias("_key"),
                         F.col("id").alias("stored_id"))
    reports = parsed.withColumn("_key", F.when(F.col("accepted"), F.col("_key")))
    found = reports.join(ends.join(keys, "_key", "left"), "_key", "left")
    created = F.col("stored_id").isNull() & (F.col("first.report_id") == F.col("report_id"))
    outcome = F.when(~F.col("accepted"), "rejected").when(created, "created").otherwise("updated")
    return found.select(
        "report_id", outcome.alias("outcome"), "reject_reason",
        F.when(F.col("accepted"), F.coalesce("stored_id", "new_id")).alias("scan_id"),
        *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in RECEIPT_IDENTITY],
        F.when(F.col("accepted"), F.col("last.report_id") == F.col("report_id")).alias("is_current"))


def upsert_catalog(catalog: DataFrame, findings: DataFrame) -> DataFrame:
    """The catalog plus every unseen triple of the findings; ``is_new`` marks the additions."""
    triples = findings.select(*TRIPLE).distinct()
    new = triples.join(catalog.select(*TRIPLE), TRIPLE, "left_anti")
    new = new.select(catalog_id(*[F.col(c) for c in TRIPLE]).alias("id"), *TRIPLE, F.lit(True).alias("is_new"))
    return catalog.select(*CATALOG_COLUMNS, F.lit(False).alias("is_new")).unionByName(new)


def replace_scan_links(links: DataFrame, upserted: DataFrame, findings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop every link of a scan set by this batch and add one per finding of its winning report.

    A scan whose winning report has no findings (clean, or not decodable) is left
    without links. Links of untouched scans, orphans included, stay as stored.
    The catalog lookup joins on the triple; adaptive execution broadcasts the
    catalog when it is small and otherwise splits skewed join partitions.
    """
    touched = upserted.where(F.col("applied_report_id").isNotNull()).select(
        F.col("id").alias("scan_id"), F.col("applied_report_id").alias("report_id"))
    new_findings = findings.join(touched, "report_id")
    cat = catalog.select(F.col("id").alias("vulnerability_id"), *TRIPLE)
    new_links = new_findings.join(cat, TRIPLE).select(*LINK_COLUMNS)
    kept = links.select(*LINK_COLUMNS).join(touched.select("scan_id"), "scan_id", "left_anti")
    return kept.unionByName(new_links)


@dataclass(frozen=True)
class BatchResult:
    scans: DataFrame        # upsert_scans output (stored columns plus bookkeeping)
    catalog: DataFrame      # upsert_catalog output (with is_new)
    links: DataFrame
    rejected: DataFrame     # quarantine rows of the batch

    def store(self) -> Store:
        return Store(self.scans.select(*STORED_SCAN_COLUMNS), self.catalog.select(*CATALOG_COLUMNS),
                     self.links.select(*LINK_COLUMNS))


def apply_batch(state: Store, envelopes: DataFrame, materialize: bool = True) -> BatchResult:
    """The tables after applying ``envelopes`` to ``state`` (scans with version columns)."""
    return apply_prepared(state, prepare_batch(envelopes, materialize))


def apply_prepared(state: Store, batch: Batch, materialize: bool = False) -> BatchResult:
    """The tables after applying an already parsed batch to ``state``.

    With ``materialize`` the merged scans are written once, because the link
    replacement and the writes all consume them.
    """
    scans = upsert_scans(state.scans, batch.accepted)
    if materialize:
        scans = write_once(scans, "merged-scans")
    catalog = upsert_catalog(state.catalog, batch.findings)
    links = replace_scan_links(state.links, scans, batch.findings, catalog)
    return BatchResult(scans, catalog, links, batch.rejected)


def upsert_tag_moves(stored: DataFrame, upserted: DataFrame) -> DataFrame:
    """Stored scans that the batch updated: tag and time before and after, and how many
    accepted reports matched each."""
    old = stored.select("id", F.col("image_tag").alias("old_tag"), F.col("created_at").alias("old_created_at"))
    moved = upserted.where(F.col("status") == "updated")
    return moved.join(old, "id").select(
        "id", "image_name", "image_digest", "old_tag", F.col("image_tag").alias("new_tag"),
        "old_created_at", F.col("created_at").alias("new_created_at"),
        F.col("reports_matched").alias("reports_applied"),
    )


def link_counts(scans: DataFrame, links: DataFrame) -> DataFrame:
    """Scans (without the report text) with the number of links pointing at each."""
    per_scan = links.groupBy("scan_id").agg(F.count(F.lit(1)).cast("bigint").alias("link_count"))
    cols = [c for c in scans.columns if c != "scan_result"]
    return scans.select(*cols).join(per_scan.withColumnRenamed("scan_id", "id"), "id", "left") \
        .withColumn("link_count", F.coalesce(F.col("link_count"), F.lit(0).cast("bigint")))
