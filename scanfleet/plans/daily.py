"""Applying reports one UTC ingest day at a time.

Applying day batches in date order is the same as replaying all reports in
``(ingested_at, report_id)`` order (a late report belongs to its own date), so
the state after the last day equals one batch ingest of everything. The job
therefore parses every report once and derives each day's effect set-wise,
instead of running one sequential job per day:

* a scan key is *inserted* on the first day it is seen unless it was stored;
* every other accepted report *updates* a scan, one inserted earlier that day included;
* a catalog triple is *added* on the first day any accepted report carries it;
* the links of a key at the end of a day are the findings of that day's last
  report, so the change in the links table per day is a sum of per-key
  differences (a lag over each key's days), accumulated over the days.

The tables after each day are persisted as a day-partitioned change log
(the end-of-day version of every scan touched that day, its links, and the
catalog entries added that day) next to the final state; ``state_after_day``
rebuilds the tables as they were after any day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfleet.functions.ids import catalog_id
from scanfleet.operators import ingest as I
from scanfleet.operators.ordering import first_per_group
from scanfleet.schemas import CATALOG_COLUMNS, LINK_COLUMNS
from scanfleet.session import materialize, new_work_dir, prepare_session
from scanfleet.sources.store import VersionedStore
from scanfleet.sources.tables import Store, read_report_table, read_store

TRIPLE = ["cve_id", "pkg_name", "pkg_version"]


def daily_effects(state: Store, parsed: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Per-day statistics and the change log, from a starting state and parsed reports."""
    parsed = parsed.withColumn("day", F.to_date("ingested_at"))
    acc = parsed.where("accepted")

    per_day = parsed.groupBy("day").agg(
        F.count_if("accepted").cast("bigint").alias("accepted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected"),
    )

    stored = state.scans.withColumn("_key", I.scan_key(F.col("image_name"), F.col("image_digest"), F.col("id")))
    first_day = acc.groupBy("_key").agg(F.min("day").alias("first_day"))

    inserted = first_day.join(stored.select("_key"), "_key", "left_anti").groupBy(F.col("first_day").alias("day")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("scans_inserted"))

    findings = acc.select("day", F.inline("_findings")).select("day", *TRIPLE)
    triple_first = findings.groupBy(*TRIPLE).agg(F.min("day").alias("day")) \
        .join(state.catalog.select(*TRIPLE), TRIPLE, "left_anti")
    catalog_added = triple_first.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("catalog_added"))

    # Links: each (key, day) ends with the findings of that day's last report.
    last_of_day = first_per_group(acc, ["_key", "day"], I.last_first())
    n_links = last_of_day.select("_key", "day", F.size("_findings").cast("bigint").alias("n"))
    base_links = state.links.groupBy("scan_id").agg(F.count(F.lit(1)).cast("bigint").alias("base_n"))
    stored_links = stored.select("_key", F.col("id").alias("scan_id")).join(base_links, "scan_id") \
        .select("_key", "base_n")
    by_key = Window.partitionBy("_key").orderBy("day")
    deltas = n_links.join(stored_links, "_key", "left").withColumn(
        "prev", F.coalesce(F.lag("n").over(by_key), F.col("base_n"), F.lit(0).cast("bigint")))
    link_delta = deltas.groupBy("day").agg(F.sum(F.col("n") - F.col("prev")).cast("bigint").alias("link_delta"))

    totals = state.scans.agg(F.count(F.lit(1)).cast("bigint").alias("base_scans")) \
        .join(state.links.agg(F.count(F.lit(1)).cast("bigint").alias("base_links")), how="inner", on=F.lit(True))

    stats = per_day
    for extra in (inserted, catalog_added, link_delta):
        stats = stats.join(extra, "day", "left")
    stats = stats.fillna(0, ["scans_inserted", "catalog_added", "link_delta"])
    stats = stats.withColumn("scans_updated", F.col("accepted") - F.col("scans_inserted"))
    # One row per day: the running sums run over a few hundred or thousand rows.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.join(totals, how="inner", on=F.lit(True)).select(
        "day", "accepted", "rejected", "scans_inserted", "scans_updated", "catalog_added",
        (F.col("base_scans") + F.sum("scans_inserted").over(upto)).cast("bigint").alias("scans_total"),
        (F.col("base_links") + F.sum("link_delta").over(upto)).cast("bigint").alias("links_total"),
    )

    # Change log: the end-of-day scan of every touched key, its links and the day's new catalog entries.
    old = stored.select("_key", F.col("id").alias("old_id"), F.col("was_inserted").alias("old_inserted"))
    day_scans = last_of_day.join(old, "_key", "left").select(
        "day", "_key",
        F.coalesce("old_id", "new_id").alias("id"), "image_name", "image_tag", "image_digest",
        F.col("raw").alias("scan_result"), F.col("ingested_at").alias("created_at"),
        "vuln_critical", "vuln_high", "vuln_medium", "vuln_low", "vuln_unknown",
        F.col("ingested_at").alias("last_ingested_at"), F.col("report_id").alias("last_report_id"),
        F.coalesce("old_inserted", F.lit(True)).alias("was_inserted"), "_findings",
    )
    new_catalog = triple_first.select("day", *TRIPLE).withColumn(
        "id", catalog_id(*[F.col(c) for c in TRIPLE]))
    catalog_now = state.catalog.select(*CATALOG_COLUMNS).unionByName(new_catalog.select(*CATALOG_COLUMNS))
    day_links = day_scans.select("day", F.col("id").alias("scan_id"), F.inline("_findings")).join(
        catalog_now.select(F.col("id").alias("vulnerability_id"), *TRIPLE), TRIPLE).select("day", *LINK_COLUMNS)
    log = {"scans": day_scans.drop("_findings", "_key"), "links": day_links, "catalog": new_catalog}
    return stats, log


def write_log(log: dict[str, DataFrame], folder: str) -> None:
    for name, df in log.items():
        df.write.partitionBy("day").parquet(f"{folder}/{name}")


def state_after_day(spark: SparkSession, base: Store, folder: str, day: date) -> Store:
    """The tables as they were after ``day``, from the starting state and the change log."""
    upto = F.col("day") <= F.lit(day)
    scans_log = spark.read.parquet(f"{folder}/scans").where(upto)
    latest = first_per_group(scans_log, ["id"], [F.col("day").desc()])
    touched = latest.select("id", "day")
    scans = base.scans.join(touched.select("id"), "id", "left_anti").unionByName(
        latest.drop("day").select(*base.scans.columns))
    links_log = spark.read.parquet(f"{folder}/links").join(
        touched.withColumnRenamed("id", "scan_id"), ["scan_id", "day"])
    links = base.links.join(touched.select(F.col("id").alias("scan_id")), "scan_id", "left_anti") \
        .unionByName(links_log.select(*LINK_COLUMNS))
    catalog = base.catalog.unionByName(
        spark.read.parquet(f"{folder}/catalog").where(upto).select(*CATALOG_COLUMNS))
    return Store(scans, catalog, links)


def ingest_daily_batches(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-day effect of applying the delivered reports day by day on the stored tables.

    Persists the change log (state after each day) and the final state as a store version.
    """
    prepare_session(spark)
    work = work_dir or new_work_dir(spark, "daily")
    state = I.starting_store(read_store(spark, tables_dir))
    parsed = materialize(I.parse_batch(read_report_table(spark, tables_dir)), "daily-parsed")
    stats, log = daily_effects(state, parsed)
    write_log(log, f"{work}/log")
    final = I.apply_prepared(state, I.batch_from_parsed(parsed))
    VersionedStore(spark, f"{work}/store").commit(final.store(), final.rejected)
    stats.write.parquet(f"{work}/days")
    return spark.read.parquet(f"{work}/days")

