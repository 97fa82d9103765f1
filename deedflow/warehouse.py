"""Warehouse tables with atomic replacement on plain Parquet.

Each table is a catalog table (``stg.raw_deals``, ``dds.fct_deals``, ...)
whose location is one immutable version directory.  A refresh writes the new
version to a fresh directory and then repoints the table with
``ALTER TABLE ... SET LOCATION``: a reader sees the old or the new version,
never a mix, and a job that fails before the repoint leaves the table as it
was.  Written versions also cut the lineage of long jobs, so a lost executor
only recomputes work since the last version.

Readers that started before a swap keep reading the old version.  It stays until
:meth:`Warehouse.clean_up` deletes it, after a retention time.

A merge of a few rows into a large table doesn't rewrite it.  The changed rows
go to a small companion table, ``<name>_changes``, and :meth:`Warehouse.table`
lays them over the large one by key.  Once they are a fixed share of the table,
both are written as one new version.  SQL readers find the same rows in the view
``<name>_latest``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.operators.merge import fits_broadcast, replace_by_key, without_keys


# Payloads repeat their field names in every row, which this codec makes far smaller than the default one.
COMPRESSION = "zstd"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and must be set.  Only in
    local mode, where it may be unset, is a fresh local folder created.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_job_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared scratch root."""
    return f"{scratch_root(spark)}/{label}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage, so later uses neither recompute it (costly Python
    parsing, numbering by partition) nor depend on lost executors.
    """
    folder = new_job_root(df.sparkSession, label)
    made = _intermediates.get()
    if made is not None:
        made.append(folder)
    df.write.option("compression", COMPRESSION).parquet(f"{folder}/data")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/data")


# Folders of the intermediate tables that the innermost ``temporary_tables`` block has made.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the intermediate tables that ``materialise`` stored inside it.

    Results that are still read afterwards must be warehouse tables by then.
    """
    made: list[str] = []
    token = _intermediates.set(made)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in made:
            _delete(spark, folder)


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _delete(spark: SparkSession, path: str) -> None:
    files, location = _file_system(spark, path)
    files.delete(location, True)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if it doesn't exist."""
    files, location = _file_system(spark, path)
    return files.getContentSummary(location).getLength() if files.exists(location) else 0


# Changed rows wait beside a table until they are this share of its rows.
MAX_CHANGED_SHARE = 0.1


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Catalog-backed tables under one root folder.

    ``root`` is where new versions are written; ``databases`` maps the layer
    names ``stg``, ``dds`` and ``cdm`` to catalog database names.
    """

    def __init__(self, spark: SparkSession, root: str, databases: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.databases = {"stg": "stg", "dds": "dds", "cdm": "cdm"}
        if databases:
            self.databases.update(databases)
        # Versions that this object wrote and that still exist, oldest first, each with the time of its switch.
        self._written: dict[tuple[str, str], list[tuple[str, float]]] = {}
        # How each table was last merged into: "overlay" or "rewrite".
        self.last_merge: dict[tuple[str, str], str] = {}
        # Rows stored by ``prepare`` and not yet merged: their folder, and the list of folders to delete that it is in.
        self._prepared: dict[tuple[str, str], tuple[DataFrame, str, list[str] | None]] = {}

    def qualified(self, layer: str, name: str) -> str:
        return f"{_q(self.databases[layer])}.{_q(name)}"

    def display_name(self, layer: str, name: str) -> str:
        return f"{self.databases[layer]}.{name}"

    def ensure_layer(self, layer: str) -> None:
        db = self.databases[layer]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_q(db)} LOCATION '{self.root}/{db}.db'"
        )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.databases[layer]}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        """The table as it is now, merged rows included."""
        stored = self.spark.table(self.qualified(layer, name))
        changes, key, few = self._changes(layer, name)
        if changes is None:
            return stored
        keys = changes.select(key)
        kept = stored.join(F.broadcast(keys) if few else keys, on=key, how="left_anti")
        return kept.select(*stored.columns).unionByName(changes.select(*stored.columns))

    def location(self, layer: str, name: str) -> str:
        """The folder that holds the table's current version."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        return next(row[1] for row in rows if row[0] == "Location")

    def _changes(self, layer: str, name: str) -> tuple[DataFrame | None, str, bool]:
        """Rows merged into the table's current version, their key, and whether the keys may be broadcast.

        The folder of the changes names the version that they belong to, so one
        switch of the table's own location also leaves its old changes behind.
        """
        companion = f"{name}_changes"
        if not self.exists(layer, companion):
            return None, "", False
        version, key, size = self.location(layer, companion).rstrip("/").split("/")[-4:-1]
        if version != self._version(layer, name):
            return None, "", False
        return self.spark.table(self.qualified(layer, companion)), key, size == "few"

    def _version(self, layer: str, name: str) -> str:
        return hashlib.md5(self.location(layer, name).encode()).hexdigest()[:16]

    def prepare(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which are about to be merged, as the first part of the table's next version.

        A :meth:`merge` that rewrites the table then only adds the rows that stay, so
        a large load is written once.  One that doesn't deletes this part.
        """
        version, made = self._new_version(layer, name), _intermediates.get()
        if made is not None:
            made.append(version)
        rows.write.option("compression", COMPRESSION).parquet(version)
        stored = self.spark.read.schema(rows.schema).parquet(version)
        self._prepared[layer, name] = stored, version, made
        return stored

    def merge(
        self, layer: str, name: str, rows: DataFrame, key: str, arranged: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Replace or add stored ``rows``, at most one per ``key``, atomically.

        Writes only changed rows, or a whole new version, laid out by
        ``arranged``, once those are ``MAX_CHANGED_SHARE`` of the table.  Rows
        from :meth:`prepare` can't be read any more afterwards.
        """
        prepared, part, made = self._prepared.get((layer, name), (None, "", None))
        if prepared is rows:
            del self._prepared[layer, name]
        else:
            part = ""
        merged = rows
        changes, _, _ = self._changes(layer, name)
        if changes is not None:
            missing = [c for c in rows.columns if c not in changes.columns]
            rows = replace_by_key(changes, rows.drop(*missing), key)
        total = self.spark.table(self.qualified(layer, name)).count()
        if rows.count() >= MAX_CHANGED_SHARE * total:
            current = arranged(self.table(layer, name))
            kept = without_keys(current, merged.select(key), key)
            if part and dict(current.dtypes) == dict(merged.dtypes):
                # From here on the part belongs to the table and outlives intermediate tables.
                if made is not None:
                    made.remove(part)
                self.commit(layer, name, kept.select(*current.columns), completes=part)
                part = ""
            else:
                self.commit(layer, name, kept.unionByName(merged.select(*current.columns)))
            self._show_latest(layer, name, f"SELECT * FROM {self.qualified(layer, name)}")
            self.last_merge[layer, name] = "rewrite"
        else:
            size = "few" if fits_broadcast(rows.select(key)) else "many"
            version = self._version(layer, name)
            self.commit(layer, f"{name}_changes", rows, folder=f"{version}/{key}/{size}/")
            # Each side is read only if its files belong together: once either table moves on, the view drops the
            # changes of the older version by itself, with no moment at which it shows them.
            changes = self.qualified(layer, f"{name}_changes")
            stored = self.spark.table(self.qualified(layer, name)).columns
            columns = ", ".join(_q(c) for c in stored)
            folder = self.location(layer, name).rstrip("/").split("/")[-1]
            fits = f"EXISTS (SELECT 1 FROM (SELECT _metadata.file_path AS path FROM {self.qualified(layer, name)} LIMIT 1) WHERE path LIKE '%/{folder}/%')"
            self._show_latest(
                layer, name,
                f"WITH changes AS (SELECT * FROM {changes} WHERE {fits}) "
                f"SELECT {columns} FROM {self.qualified(layer, name)} LEFT ANTI JOIN changes USING ({_q(key)}) "
                f"UNION ALL SELECT {columns} FROM changes",
            )
            self.last_merge[layer, name] = "overlay"
        if part:
            _delete(self.spark, part)
        return self.table(layer, name)

    def _show_latest(self, layer: str, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, f'{name}_latest')} AS {query}")

    def _point(self, layer: str, name: str, location: str, schema: T.StructType) -> None:
        self.ensure_layer(layer)
        target = self.qualified(layer, name)
        if self.exists(layer, name):
            known = set(self.table(layer, name).columns)
            added = [f for f in schema.fields if f.name not in known]
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
            # Columns come after the switch: a stop in between hides them, but no row has them empty.
            if added:
                columns = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in added)
                self.spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({columns})")
            self.spark.catalog.refreshTable(f"{self.databases[layer]}.{name}")
        else:
            self.spark.sql(
                f"CREATE TABLE {target} ({schema.toDDL()}) USING parquet LOCATION '{location}'"
            )

    def attach(self, layer: str, name: str, location: str) -> DataFrame:
        """Make existing Parquet data the current version, without copying."""
        schema = self.spark.read.parquet(location).schema
        if self.exists(layer, name):
            self.spark.sql(f"DROP TABLE {self.qualified(layer, name)}")
        self._point(layer, name, location, schema)
        return self.table(layer, name)

    def _new_version(self, layer: str, name: str, folder: str = "") -> str:
        return f"{self.root}/{self.databases[layer]}.db/{name}/{folder}v{time.time_ns()}-{uuid.uuid4().hex[:6]}"

    def commit(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        before_swap=None,
        folder: str = "",
        completes: str = "",
    ) -> DataFrame:
        """Write ``df`` as the table's next version and switch to it atomically.

        If the write fails, the table keeps its current version.
        ``before_swap``, if given, is called with the written version before
        the table is repointed (for example to record table properties).
        ``folder`` goes into the version's path.  ``completes`` is a version
        that holds other rows already, but that the table hasn't switched to.
        """
        version = completes or self._new_version(layer, name, folder)
        writer = df.write.mode("append" if completes else "errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        written = self.spark.read.schema(df.schema).parquet(version)
        if before_swap is not None:
            self.ensure_layer(layer)
            if not self.exists(layer, name):
                self._point(layer, name, version, df.schema)
            before_swap(written)
        self._point(layer, name, version, df.schema)
        self._written.setdefault((layer, name), []).append((version, time.time()))
        return written

    def clean_up(self, retention: dt.timedelta) -> None:
        """Delete versions that were replaced at least ``retention`` ago, and merged rows that a rewrite took in.

        Only versions that this object wrote are deleted, never attached data or
        those of earlier runs.  A reader that started within the retention time is safe.
        """
        limit = time.time() - retention.total_seconds()
        for layer, name in list(self._written):
            base = name.removesuffix("_changes")
            if base != name and self._written.get((layer, base)) and self._changes(layer, base)[0] is None:
                if self._written[layer, base][-1][1] > limit:
                    continue
                self._show_latest(layer, base, f"SELECT * FROM {self.qualified(layer, base)}")
                self.spark.sql(f"DROP TABLE {self.qualified(layer, name)}")
                for path, _ in self._written.pop((layer, name)):
                    _delete(self.spark, path)
                continue
            versions = self._written[layer, name]
            outdated = [old for old, (_, replaced_at) in zip(versions, versions[1:]) if replaced_at <= limit]
            for path, _ in outdated:
                _delete(self.spark, path)
            self._written[layer, name] = versions[len(outdated):]

    def table_bytes(self, layer: str, name: str) -> int:
        """Storage that a table takes: its current version, merged rows and older versions written by this object."""
        paths = [path for table in (name, f"{name}_changes") for path, _ in self._written.get((layer, table), [])]
        current = self.location(layer, name)
        if not any(current.endswith(path.rsplit("/", 1)[-1]) for path in paths):
            paths.append(current)
        return sum(stored_bytes(self.spark, path) for path in paths)

    def property(self, layer: str, name: str, key: str) -> str | None:
        """A table property, or None when the table or the property is absent."""
        if not self.exists(layer, name):
            return None
        for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect():
            if row[0] == key:
                return row[1]
        return None

    def set_property(self, layer: str, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def create_if_absent(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty table when it does not exist; an existing one keeps its data."""
        if not self.exists(layer, name):
            self.commit(layer, name, self.spark.createDataFrame([], schema))
        return self.table(layer, name)


def job_warehouse(spark: SparkSession, label: str, shared_layers: tuple[str, ...] = ()) -> Warehouse:
    """A warehouse of its own under a fresh folder of the shared scratch root.

    Its databases get a unique suffix, so jobs that run side by side in one
    session never see each other's tables; layers listed in
    ``shared_layers`` keep their plain names (``cdm`` for the dashboards).
    """
    suffix = uuid.uuid4().hex[:10]
    databases = {layer: f"{layer}_{suffix}" for layer in ("stg", "dds", "cdm") if layer not in shared_layers}
    return Warehouse(spark, new_job_root(spark, label), databases)


__all__ = ["Warehouse", "job_warehouse", "materialise", "temporary_tables", "scratch_root", "new_job_root"]
