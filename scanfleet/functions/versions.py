"""Order of package versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(version: Column) -> Column:
    """An array that sorts as package versions do.

    Numbers compare as numbers, an epoch (``2:``) goes before all, a part after ``~`` comes
    before the version without it, and any other suffix after it. This fits Debian, RPM and
    plain dotted versions. Semantic pre-releases (``1.0-rc1``) sort after their release.
    """
    epoch = F.coalesce(F.nullif(F.regexp_extract(version, r"^(\d+):", 1), F.lit("")), F.lit("0"))
    parts = F.regexp_extract_all(F.regexp_replace(version, r"^\d+:", ""), F.lit(r"(\d+|[^\d.]+)"), 1)

    def part(p: Column) -> Column:
        number = F.concat(F.lit("2"), F.lpad(p, 20, "0"))
        return F.when(p.rlike(r"^\d"), number).when(p.startswith("~"), F.concat(F.lit("0"), p)).otherwise(
            F.concat(F.lit("1"), p))

    return F.concat(F.array(F.lpad(epoch, 20, "0")), F.transform(parts, part), F.array(F.lit("1")))
