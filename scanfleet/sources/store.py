"""A persisted store of the three tables, written as immutable versions.

Each commit writes a complete new version under ``<root>/v=<n>/``: the catalog,
then the links, then the scans, and only then an empty ``_COMMITTED`` marker.
Readers take the newest committed version, so a scan never becomes visible
without its links, and a job that dies half-way leaves only an uncommitted
folder that readers ignore. Versions are never modified; the folder of an
uncommitted attempt is simply superseded by the next version number.

Files are listed and the marker written through the Hadoop FileSystem of the
session, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfleet.schemas import CATALOG_COLUMNS, LINK_COLUMNS
from scanfleet.sources.tables import Store

MARKER = "_COMMITTED"
#: Columns that single scans are looked up by. Row groups are sorted by image, which leaves these scattered.
LOOKED_UP = ["id", "image_tag"]
SCANS, CATALOG, LINKS, QUARANTINE = "scans", "catalog", "links", "quarantine"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
                if fs.exists(marker):
                    out.append(int(name[2:]))
        return sorted(out)

    def _next_version(self) -> int:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        used = [0]
        if fs.exists(root):
            for status in fs.listStatus(root):
                name = status.getPath().getName()
                if name.startswith("v=") and name[2:].isdigit():
                    used.append(int(name[2:]))
        return max(used) + 1

    def path(self, version: int, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    # -- reading and writing
    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> Store:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        read = self.spark.read.parquet
        return Store(read(self.path(v, SCANS)), read(self.path(v, CATALOG)).select(*CATALOG_COLUMNS),
                     read(self.path(v, LINKS)).select(*LINK_COLUMNS))

    def read_quarantine(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        return self.spark.read.parquet(self.path(v, QUARANTINE))

    def commit(self, store: Store, quarantine: DataFrame | None = None, extra: dict[str, DataFrame] | None = None) -> int:
        """Write a new version (catalog, links, quarantine, ``extra`` tables, scans, marker); return its number."""
        v = self._next_version()
        store.catalog.write.parquet(self.path(v, CATALOG))
        store.links.sortWithinPartitions("scan_id").write.parquet(self.path(v, LINKS))
        if quarantine is not None:
            quarantine.write.parquet(self.path(v, QUARANTINE))
        for name, table in (extra or {}).items():
            table.write.parquet(self.path(v, name))
        writer = store.scans.sortWithinPartitions("image_name", "image_tag", "created_at").write
        for column in LOOKED_UP:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(self.path(v, SCANS))
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={v}/{MARKER}")).close()
        return v

    def names(self, folder: str) -> list[str]:
        """The names in a folder; none if there is no such folder."""
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))
