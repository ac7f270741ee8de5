"""JSON documents with the scanner service's PascalCase field names.

Documents are built with ``to_json(struct(...))`` on the executors. Optional
report fields that are empty are turned into nulls first, and ``to_json``
leaves null fields out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from scanfleet.operators.reports import ROOT, normalized_report, with_root


def _opt_str(c: Column) -> Column:
    """'' becomes null, so the field is omitted."""
    return F.nullif(c, F.lit(""))


def _opt_arr(c: Column) -> Column:
    return F.when(F.size(c) > 0, c)


def rfc3339(ts: Column) -> Column:
    """UTC timestamp as RFC 3339 with the fraction's trailing zeros removed (no fraction when zero)."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.regexp_replace(text, r"\.?0+Z$", "Z")


def scan_result_struct(report: dict[str, Column]) -> Column:
    def vuln(v: Column) -> Column:
        return F.struct(
            v["cve_id"].alias("VulnerabilityID"),
            v["pkg_name"].alias("PkgName"),
            _opt_str(v["pkg_version"]).alias("PkgVersion"),
            _opt_str(v["fixed_version"]).alias("FixedVersion"),
            v["severity"].alias("Severity"),
            _opt_str(v["title"]).alias("Title"),
        )

    def section(s: Column) -> Column:
        vulns = F.transform(s["vulnerabilities"], vuln)
        return F.struct(
            _opt_str(s["target"]).alias("Target"),
            _opt_str(s["class"]).alias("Class"),
            _opt_str(s["type"]).alias("Type"),
            _opt_arr(vulns).alias("Vulnerabilities"),
        )

    return F.struct(
        _opt_str(report["artifact_name"]).alias("ArtifactName"),
        _opt_str(report["artifact_type"]).alias("ArtifactType"),
        F.struct(
            _opt_str(report["image_id"]).alias("ImageID"),
            _opt_arr(report["repo_tags"]).alias("RepoTags"),
            _opt_arr(report["repo_digests"]).alias("RepoDigests"),
        ).alias("Metadata"),
        _opt_arr(F.transform(report["results"], section)).alias("Results"),
    )


def scans_as_json(scans: DataFrame) -> DataFrame:
    """id and one JSON document per scan."""
    df = with_root(scans, "scan_result")
    doc = F.struct(
        F.col("id").alias("ID"),
        F.col("image_name").alias("ImageName"),
        F.col("image_tag").alias("ImageTag"),
        F.col("image_digest").alias("ImageDigest"),
        rfc3339(F.col("created_at")).alias("CreatedAt"),
        F.col("vuln_critical").alias("VulnCritical"),
        F.col("vuln_high").alias("VulnHigh"),
        F.col("vuln_medium").alias("VulnMedium"),
        F.col("vuln_low").alias("VulnLow"),
        F.col("vuln_unknown").alias("VulnUnknown"),
        scan_result_struct(normalized_report(F.col(ROOT))).alias("ScanResult"),
    )
    return df.select("id", F.to_json(doc).alias("json"))


def top_cves_as_json(top: DataFrame) -> DataFrame:
    """rank and one JSON document per top-CVE row."""
    doc = F.struct(
        F.col("cve_id").alias("CVEID"), F.col("severity").alias("Severity"), F.col("title").alias("Title"),
        F.col("image_count").alias("ImageCount"), F.col("fixable").alias("Fixable"),
    )
    return top.select(F.col("position").cast("int").alias("rank"), F.to_json(doc).alias("json"))


#: Names in JSON documents that are not the column's words in Pascal case.
JSON_NAMES = {"cve_id": "CVEID", "top_cves": "TopCVEs"}
OPTIONAL = ["title", "pkg_version", "fixed_version"]


def _json_name(column: str) -> str:
    return JSON_NAMES.get(column) or column.title().replace("_", "")


def rows_as_json(df: DataFrame, dataset: str) -> DataFrame:
    """One JSON document per row, with its dataset's name; empty optional texts are left out."""
    def value(name: str) -> Column:
        if name in OPTIONAL:
            return _opt_str(F.col(name))
        return rfc3339(F.col(name)) if df.schema[name].dataType == TimestampType() else F.col(name)

    doc = F.struct(*[value(c).alias(_json_name(c)) for c in df.columns])
    return df.select(F.lit(dataset).alias("dataset"), F.to_json(doc).alias("json"))


def summary_as_json(summary: DataFrame) -> DataFrame:
    """The fleet summary with Pascal-case names in its nested parts too."""
    counts = F.transform("severity_counts", lambda s: F.struct(s["severity"].alias("Severity"), s["count"].alias("Count")))
    top = F.transform("top_cves", lambda t: F.struct(
        t["cve_id"].alias("CVEID"), t["severity"].alias("Severity"), _opt_str(t["title"]).alias("Title"),
        t["image_count"].alias("ImageCount"), t["fixable"].alias("Fixable")))
    return rows_as_json(summary.withColumns({"severity_counts": counts, "top_cves": _opt_arr(top)}), "summary")


def write_json_lines(docs: DataFrame, folder: str) -> None:
    """Write the ``json`` column as JSON Lines text files into ``folder``."""
    docs.select("json").write.text(folder)
