"""The store over time: every day's reports are taken in, then retention runs.

A run covers some days and writes what they changed, as plain tables partitioned by run and day:
``scans`` and ``links`` of the scans set that day, new ``catalog`` entries, ``deleted`` scans and
the ``quarantine`` of rejected reports. Nothing written earlier is rewritten. The row of each day
in ``days`` comes last and makes the run count; what an interrupted run left is never read.

A day takes in the reports that were received on it, so it has to be over. Reports that
arrive during a run belong to a later day, and no run changes the delivered reports.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfleet.operators import ingest as I
from scanfleet.operators import retention as RT
from scanfleet.plans.daily import daily_effects
from scanfleet.plans.stored import RETENTION_AGE, RETENTION_KEEP
from scanfleet.schemas import CATALOG_COLUMNS, LINK_COLUMNS
from scanfleet.session import materialize, new_work_dir, prepare_session
from scanfleet.sources.store import VersionedStore
from scanfleet.sources.tables import Store, read_report_table, read_store

CHANGES = ["scans_inserted", "scans_updated", "scans_deleted", "links_deleted"]
DAY_COLUMNS = ["day", *CHANGES, "scans_total", "links_total"]
DAYS = ", ".join(["day date", *(f"{c} bigint" for c in DAY_COLUMNS[1:]), "run string"])


def finished_days(spark: SparkSession, root: str) -> DataFrame:
    """One row for each day that was run, with its ``run``."""
    folder = f"{root}/days"
    if not VersionedStore(spark, root).exists(folder):
        return spark.createDataFrame([], DAYS)
    return spark.read.schema(DAYS).parquet(folder)


def tables_after(spark: SparkSession, tables_dir: str, root: str, day: date | None = None) -> Store:
    """The three tables as they were after a day, by default after the last one that was run."""
    base = I.starting_store(read_store(spark, tables_dir))
    runs = [r.run for r in finished_days(spark, root).select("run").distinct().collect()]
    if not runs:
        return base

    def changes(table: str) -> DataFrame:
        rows = spark.read.parquet(f"{root}/{table}").where(F.col("run").isin(runs))
        return rows if day is None else rows.where(F.col("day") <= F.lit(day))

    set_on, gone_on = changes("scans"), changes("deleted")
    last = set_on.select("id", "day", F.lit(False).alias("gone")) \
        .unionByName(gone_on.select("id", "day", F.lit(True).alias("gone"))) \
        .groupBy("id").agg(F.max(F.struct("day", "gone")).alias("last")).select("id", "last.*")
    last = materialize(last, "last-changes")
    current = last.where(~F.col("gone")).select("id", "day")
    scans = base.scans.join(last, "id", "left_anti").unionByName(
        set_on.join(current, ["id", "day"]).select(*base.scans.columns))
    owners = last.select(F.col("id").alias("scan_id"))
    links = base.links.select(*LINK_COLUMNS).join(owners, "scan_id", "left_anti").unionByName(
        changes("links").join(current.withColumnRenamed("id", "scan_id"), ["scan_id", "day"]).select(*LINK_COLUMNS))
    catalog = base.catalog.select(*CATALOG_COLUMNS).unionByName(changes("catalog").select(*CATALOG_COLUMNS))
    return Store(scans, catalog, links)


def run_days(state: Store, parsed: DataFrame, start: date, end: date, age: timedelta,
             keep: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What the days from ``start`` to ``end`` do to ``state``: a row per day, and the changed rows.

    A scan that retention deletes is gone when its digest is reported again, so reports are
    applied to the scans that are never deleted in these days; the others only count until they go.
    """
    spark = parsed.sparkSession
    reported = parsed.where("accepted").groupBy("_key").agg(
        F.min("image_name").alias("image_name"), F.min(F.to_date("ingested_at")).alias("first_day"))
    keyed = state.scans.withColumn("_key", I.scan_key(F.col("image_name"), F.col("image_digest"), F.col("id")))
    deleted = materialize(RT.expiry_days(keyed, reported, start, end, age, keep), "expired")
    staying = Store(state.scans.join(deleted, "id", "left_anti"), state.catalog, state.links)
    stats, log = daily_effects(staying, parsed)

    lost_links = state.links.join(deleted.withColumnRenamed("id", "scan_id"), "scan_id") \
        .groupBy("day").agg(F.count(F.lit(1)).alias("links_deleted"))
    lost_scans = deleted.groupBy("day").agg(F.count(F.lit(1)).alias("scans_deleted"))
    before = state.scans.agg(F.count(F.lit(1)).alias("scans_before")).join(
        state.links.agg(F.count(F.lit(1)).alias("links_before")), on=F.lit(True))
    # One row per day from here on. Days without reports keep the totals of the day before.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    days = days.join(stats.drop("scans_total"), "day", "left").join(lost_scans, "day", "left") \
        .join(lost_links, "day", "left").fillna(0, CHANGES).join(before, on=F.lit(True))
    links = F.coalesce(F.last("links_total", ignorenulls=True).over(upto), F.col("links_before"))
    return days.select(
        "day", *CHANGES,
        (F.col("scans_before") + F.sum(F.col("scans_inserted") - F.col("scans_deleted")).over(upto)).alias("scans_total"),
        (links - F.sum("links_deleted").over(upto)).alias("links_total"),
    ), log | {"deleted": deleted}


def run_store_daily(spark: SparkSession, tables_dir: str, root: str | None = None, through: date | None = None,
                    age: timedelta = RETENTION_AGE, keep: int = RETENTION_KEEP) -> DataFrame:
    """Run every day that reports were received on and those between, up to ``through``.

    Returns a row for each day run so far. Days that an earlier call finished are not run
    again, so the job can stop after any day and go on from there. ``age`` is a day at least.
    """
    prepare_session(spark)
    root = (root or new_work_dir(spark, "daily-store")).rstrip("/")
    reports = read_report_table(spark, tables_dir)
    first, last = reports.agg(F.to_date(F.min("ingested_at")), F.to_date(F.max("ingested_at"))).first()
    done = finished_days(spark, root).agg(F.max("day")).first()[0]
    start = done + timedelta(days=1) if done else first
    last = min(last, through) if last and through else last
    while last and start <= last:
        end = min(last, start + timedelta(days=max(age.days, 1) - 1))
        received = (F.col("ingested_at") >= F.lit(start).cast("timestamp")) \
            & (F.col("ingested_at") < F.lit(end + timedelta(days=1)).cast("timestamp"))
        parsed = materialize(I.parse_batch(reports.where(received)), "daily-parsed")
        days, changes = run_days(tables_after(spark, tables_dir, root), parsed, start, end, age, keep)
        changes["quarantine"] = I.batch_from_parsed(parsed).rejected.withColumn("day", F.to_date("ingested_at"))
        run = uuid.uuid4().hex
        for table, rows in changes.items():
            rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{root}/{table}/run={run}")
        days.coalesce(1).write.parquet(f"{root}/days/run={run}")
        start = end + timedelta(days=1)
    return finished_days(spark, root).select(*DAY_COLUMNS)
