"""Stored tables that keep their earlier versions.

Every rewrite of a table goes to a fresh folder, `<table>/v-<id>`.  Only when it is complete, an
empty file in `<table>/_versions` names it as the current one, and the catalog is pointed at
it.  So a reader that has begun keeps its version, a load that stops midway changes nothing,
two loads at a time don't mix, and an earlier version can come back without its inputs.
Old versions stay until `remove_old` is called.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lootlake.session import delete_folder
from lootlake.sources.tables import DEFAULT_FORMAT, ensure_schema, register_table

#: Version folders that this process has written.
_written: set[str] = set()


class VersionedTable:
    """The versions of catalog table `name`, stored under `base`."""

    def __init__(self, spark: SparkSession, name: str, base: str, fmt: str = DEFAULT_FORMAT):
        self.spark = spark
        self.name = name
        self.base = base.rstrip("/")
        self.fmt = fmt

    def _listed(self, folder: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        storage = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(entry.getPath().getName() for entry in storage.listStatus(path)) if storage.exists(path) else []

    def history(self) -> list[str]:
        """Names of the versions in the order in which they became current; one that was restored stands there again."""
        return [entry.split("-", 1)[1] for entry in self._listed(f"{self.base}/_versions")]

    def exists(self) -> bool:
        return bool(self.history())

    def read(self, version: str | None = None) -> DataFrame:
        """One version, by default the current one.  Later rewrites don't change what the frame reads."""
        known = self.history()
        if not known or version not in (None, *known):
            raise LookupError(f"table {self.name} has no {version or 'version'} under {self.base}")
        return self._load(version or known[-1])

    def _load(self, version: str, schema: StructType | None = None) -> DataFrame:
        """A version's rows; with `schema`, no file is opened to find it."""
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(schema) if schema else reader).load(f"{self.base}/{version}")

    def write(self, df: DataFrame) -> DataFrame:
        """Store `df`, which may read the table itself, as the new current version, and return that."""
        version = f"v-{uuid.uuid4().hex}"
        df.write.format(self.fmt).save(f"{self.base}/{version}")
        _written.add(f"{self.base}/{version}")
        written = self._load(version, df.schema)
        self._make_current(version, written)
        return written

    def restore(self, version: str) -> DataFrame:
        """Make an earlier version current again; nothing is copied."""
        restored = self.read(version)
        self._make_current(version, restored)
        return restored

    def changes(self, before: str, after: str | None = None) -> tuple[int, int]:
        """Rows of version `before` that `after` (by default the current one) lacks, and the other way round; repeats count."""
        old, new = self.read(before), self.read(after)
        return old.exceptAll(new).count(), new.exceptAll(old).count()

    def _make_current(self, version: str, rows: DataFrame) -> None:
        known = self._listed(f"{self.base}/_versions")
        number = int(known[-1].split("-", 1)[0]) + 1 if known else 0
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/_versions/{number:010d}-{version}")
        mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).createNewFile(mark)
        self._register(version, rows.schema)

    def register(self) -> None:
        """Point the catalog at the current version, with its columns."""
        version = self.history()[-1]
        self._register(version, self._load(version).schema)

    def _register(self, version: str, schema: StructType) -> None:
        path = f"{self.base}/{version}"
        if "." in self.name:
            ensure_schema(self.spark, self.name.split(".", 1)[0], self.base.rpartition("/")[0])
        known = self.spark.catalog.tableExists(self.name) and self.spark.catalog.getTable(self.name).tableType != "VIEW"
        if known and self.spark.table(self.name).schema == schema:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            register_table(self.spark, self.name, path, self.fmt, schema)

    def remove_old(self) -> list[str]:
        """Remove the files of all versions but the current one, and return the folders that stay.

        Only folders that this process has written are removed.  Those of earlier runs are for the
        storage's own clean-up; they are what is returned.
        """
        current = self.history()[-1:]
        old = [f"{self.base}/{v}" for v in self._listed(self.base) if v.startswith("v-") and v not in current]
        for folder in _written.intersection(old):
            delete_folder(self.spark, folder)
            _written.discard(folder)
            old.remove(folder)
        return old
