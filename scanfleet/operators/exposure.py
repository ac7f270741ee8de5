"""How the fleet's vulnerabilities develop: exposure over time, backlog, staleness, upgrades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfleet.functions.severity import SEVERITIES, normalize_severity, severity_rank
from scanfleet.operators.analytics import current_links, fixable_rows
from scanfleet.operators.ordering import rank_in_groups
from scanfleet.operators.scans import latest_per_tag, latest_per_tag_bucket
from scanfleet.schemas import COUNT_FIELDS
from scanfleet.session import materialize

FINDING = ["cve_id", "pkg_name"]


def stored_findings(links: DataFrame, catalog: DataFrame, legacy: DataFrame) -> DataFrame:
    """Distinct (scan_id, cve_id, pkg_name) of the links and the legacy findings."""
    named = links.select("scan_id", F.col("vulnerability_id").alias("id")).join(catalog.select("id", *FINDING), "id")
    return named.select("scan_id", *FINDING).unionByName(legacy.select("scan_id", *FINDING)).distinct()


def exposure_periods(scans: DataFrame, findings: DataFrame, *measures: Column) -> DataFrame:
    """When each image and tag gained and lost each finding.

    One row per unbroken run of scans of an (image, tag) that have the finding. The run
    ends with the next scan, whose time is ``resolved_at``; null means still open. Only
    narrow columns of the scans are ranked, and a much-scanned tag is ranked in pieces.
    ``measures`` are further aggregates of a run's findings, added as columns.
    """
    narrow = scans.select(F.struct("image_name", "image_tag").alias("pair"), "id", "created_at")
    ranked = rank_in_groups(narrow, "pair", [F.col("created_at").asc(), F.col("id").asc()], "n")
    seen = findings.join(ranked.withColumnRenamed("id", "scan_id"), "scan_id")
    # in a run, the scan's number grows as fast as the number of its finding
    run = F.col("n") - F.row_number().over(Window.partitionBy("pair", *FINDING).orderBy("n"))
    runs = seen.withColumn("run", run).groupBy("pair", *FINDING, "run").agg(
        F.min_by("scan_id", "n").alias("first_scan_id"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("scans"),
        (F.max("n") + 1).alias("n"),
        *measures,
    )
    more = runs.columns[len(["pair", *FINDING, "run", "first_scan_id", "first_seen", "last_seen", "scans", "n"]):]
    after = ranked.select("pair", "n", F.col("created_at").alias("resolved_at"))
    return runs.join(after, ["pair", "n"], "left").select(
        "pair.image_name", "pair.image_tag", *FINDING, "first_scan_id", "first_seen", "last_seen", "resolved_at", "scans", *more)


def remediation_times(scans: DataFrame, links: DataFrame, catalog: DataFrame, legacy: DataFrame) -> DataFrame:
    """How long findings stayed before they were gone, per severity, for the fleet and each image.

    A run counts under the most severe severity it had. Means and medians are exact; for the
    median, durations are ranked in pieces, so the fleet's many runs never meet in one task.
    """
    rank = severity_rank(normalize_severity(F.col("severity")))
    named = links.select("scan_id", F.col("vulnerability_id").alias("id"), rank.alias("rank")).join(
        catalog.select("id", *FINDING), "id").drop("id")
    found = named.unionByName(legacy.select("scan_id", *FINDING, rank.alias("rank")))
    found = found.groupBy("scan_id", *FINDING).agg(F.min("rank").alias("rank"))
    runs = exposure_periods(scans, found, F.min("rank").alias("rank"))
    micros = F.unix_micros("resolved_at") - F.unix_micros("first_seen")
    scopes = F.array(*[F.struct(F.lit(scope).alias("scope"), name.alias("image_name"),
                                F.get(F.array(*map(F.lit, SEVERITIES)), F.col("rank") - 1).alias("severity"))
                       for scope, name in (("fleet", F.lit("")), ("image", F.col("image_name")))])
    durations = materialize(runs.select(F.explode(scopes).alias("group"), micros.alias("micros")), "durations")
    totals = durations.groupBy("group").agg(
        F.count("micros").alias("resolved"), F.count_if(F.col("micros").isNull()).alias("still_open"),
        (F.sum(F.col("micros").cast("decimal(20,0)")).cast("double") / F.count("micros") / 1_000_000).alias("mean_seconds"))
    ranked = rank_in_groups(durations.where("micros is not null"), "group", [F.col("micros").asc()], "n")
    middle = F.col("n").isin(F.floor((F.col("resolved") + 1) / 2), F.floor(F.col("resolved") / 2) + 1)
    medians = ranked.join(totals.select("group", "resolved"), "group").where(middle).groupBy("group").agg(
        (F.avg("micros") / 1_000_000).alias("median_seconds"))
    return totals.join(medians, "group", "left").select("group.*", "resolved", "still_open", "mean_seconds", "median_seconds")


def preview_rescans(scans: DataFrame, links: DataFrame, catalog: DataFrame, legacy: DataFrame) -> DataFrame:
    """What a rescan of each current image would likely change, as newer scans of any image tell.

    The newest scan that has a (CVE, package, version) says what is known of it. A current
    scan that is older either has other values for it, or has the package version without
    the CVE. Known values are folded per triple before any join, so one that most scans have
    is a single row.
    """
    triple, values = [*FINDING, "pkg_version"], F.struct("severity", "fixed_version")
    severity = normalize_severity(F.col("severity")).alias("severity")
    named = links.select("scan_id", F.col("vulnerability_id").alias("id"), severity, "fixed_version").join(
        catalog.select("id", *triple), "id").drop("id")
    found = named.unionByName(legacy.select("scan_id", severity, "fixed_version", *triple))
    current = latest_per_tag(scans.select("id", "image_name", "image_tag", "created_at")).select(
        F.col("id").alias("scan_id"), F.struct("image_name", "image_tag", F.struct("created_at", "id").alias("time")).alias("current"))
    times = scans.groupBy(F.col("id").alias("scan_id")).agg(F.max(F.struct("created_at", "id")).alias("time"))
    # dealt by scan and sorted once, for the grouping, the numbers and the join
    package = ["scan_id", "pkg_name", "pkg_version"]
    found = found.repartition("scan_id").groupBy(*package, "cve_id").agg(F.max(values).alias("values"))
    found = found.withColumn("n", F.row_number().over(Window.partitionBy(*package).orderBy("cve_id")))
    # written once, as what is known and both kinds of change start from them
    found = materialize(found.join(times.join(current, "scan_id", "left"), "scan_id"), "dated-findings")
    known = materialize(found.groupBy(*triple).agg(F.max(F.struct("time", "values")).alias("known")), "known-findings")
    own = found.where("current is not null").select("scan_id", "current.*", *triple, "values", "n")
    newer = F.col("known.time") > F.col("time")
    changed = own.drop("n").join(known, triple).where(newer & (F.col("known.values") != F.col("values")))
    packages = own.where("n = 1 and pkg_version <> ''").withColumnRenamed("cve_id", "first_cve").drop("values", "n")
    # a package's first finding needs no look-up among the scan's findings
    other = F.coalesce(F.col("cve_id") != F.col("first_cve"), F.lit(True))
    added = packages.join(known, ["pkg_name", "pkg_version"]).where(newer & other).drop("first_cve").join(
        own.select("scan_id", *FINDING), ["scan_id", *FINDING], "left_anti")
    added = added.withColumn("values", F.lit(None).cast(own.schema["values"].dataType))
    both = changed.withColumn("change", F.lit("changed")).unionByName(added.withColumn("change", F.lit("added")))
    return both.select(
        "scan_id", "image_name", "image_tag", *triple, "change", "known.values.severity", "known.values.fixed_version",
        F.col("known.time.created_at").alias("known_at"), F.col("values.severity").alias("old_severity"),
        F.col("values.fixed_version").alias("old_fixed_version"))


def fix_backlog_by_age(scans: DataFrame, links: DataFrame, catalog: DataFrame, legacy: DataFrame,
                       now: datetime) -> DataFrame:
    """Current fixable findings per severity and by how long their image and tag have carried them."""
    periods = exposure_periods(scans, stored_findings(links, catalog, legacy)).where(F.col("resolved_at").isNull())
    since = periods.select("image_name", "image_tag", *FINDING, "first_seen")
    carried = fixable_rows(latest_per_tag(scans), links, catalog).join(since, ["image_name", "image_tag", *FINDING])
    days = (F.unix_micros(F.lit(now)) - F.unix_micros("first_seen")) / F.lit(86_400_000_000)
    bucket = F.when(days < 30, "0-29").when(days < 60, "30-59").when(days < 90, "60-89").otherwise("90+")
    return carried.groupBy("severity", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("findings"), F.min("first_seen").alias("oldest_since"))


def scan_staleness(scans: DataFrame, now: datetime) -> DataFrame:
    """Time since the latest scan of every image and tag; negative for a scan after ``now``."""
    age = (F.unix_micros(F.lit(now)) - F.unix_micros("last_scanned_at")) / F.lit(1_000_000)
    latest = scans.groupBy("image_name", "image_tag").agg(F.max("created_at").alias("last_scanned_at"))
    return latest.withColumn("age_seconds", F.floor(age))


def fleet_posture_daily(scans: DataFrame) -> DataFrame:
    """Open vulnerabilities of the whole fleet at the end of every day, quiet days included.

    The last scan of an image and tag on a day changes the fleet by its difference to the
    one before. These changes are summed per day, then over the days.
    """
    last = latest_per_tag_bucket(scans.select("id", "image_name", "image_tag", "created_at", *COUNT_FIELDS))
    before = Window.partitionBy("image_name", "image_tag").orderBy("bucket")
    changes = last.select(
        F.to_date("bucket").alias("day"),
        F.when(F.lag("id").over(before).isNull(), 1).otherwise(0).alias("total_scans"),
        *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c.removeprefix("vuln_")) for c in COUNT_FIELDS],
    )
    names = changes.columns[1:]
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in names])
    days = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    upto = Window.orderBy("day")  # one row for each day
    sums = days.join(daily, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, F.lit(0))).over(upto).cast("bigint").alias(c) for c in names])
    total = sum((F.col(c) for c in names[2:]), F.col(names[1]))
    return sums.select("day", "total_scans", total.alias("total_vulnerabilities"), *names[1:])


def package_upgrade_plan(scans: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each installed package version with a fix: how many current findings an upgrade
    clears, on how many images, and how many stay."""
    lk = current_links(latest_per_tag(scans), links)
    per_entry = lk.groupBy(F.col("vulnerability_id").alias("id"), "image_name", "severity", "fixed_version").count()
    named = per_entry.join(catalog, "id")
    fix = F.col("fixed_version") != ""

    def count(which) -> F.Column:
        return F.sum(F.when(which, F.col("count")).otherwise(0))

    return named.groupBy("pkg_name", "pkg_version").agg(
        count(fix).alias("fixable"),
        count(fix & (F.col("severity") == "CRITICAL")).alias("critical"),
        count(fix & (F.col("severity") == "HIGH")).alias("high"),
        F.count_distinct(F.when(fix, F.col("cve_id"))).alias("cves"),
        F.count_distinct(F.when(fix, F.col("image_name"))).alias("images"),
        F.array_sort(F.collect_set(F.when(fix, F.col("fixed_version")))).alias("fixed_versions"),
        count(~fix).alias("not_fixable"),
    ).where("fixable > 0")
