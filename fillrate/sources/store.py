"""Job outputs kept as immutable Parquet versions plus an append-only log.

Each write puts a table's rows in a new version folder; the write becomes
visible only when a commit row is appended to the store's shared log
``<root>/_log``.  One commit may cover several tables, so a batch's loaded
rows, quarantined lines and file ledger appear together or not at all.  A
job that dies mid-write leaves uncommitted folders that no reader sees, so
a rerun is safe and nothing is ever deleted.  ``replace`` supersedes a
table's earlier versions; ``append`` adds a batch, and a batch id committed
before is skipped, so a replayed batch changes nothing.
"""

from __future__ import annotations

import json
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("commit", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("schema_json", T.StringType()),
])


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, laptops) a fresh
    temporary folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="fillrate-")
        sc.setCheckpointDir(root)
    return root


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root folder with one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def log(self) -> list:
        """All commit rows, oldest first (empty if nothing was committed).

        The log is read once per store object and then kept up to date by
        its own commits; a store has one writer at a time.
        """
        if self._log is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            self._log = sorted(rows, key=lambda r: (r.commit, r.table))
        return self._log

    def table_log(self, name: str) -> list:
        return [r for r in self.log() if r.table == name]

    def committed_batches(self) -> set:
        """Batch ids of every commit that carried one."""
        return {r.batch for r in self.log() if r.batch is not None}

    def batches(self, name: str) -> set:
        return {r.batch for r in self.table_log(name) if r.mode == "append"}

    def exists(self, name: str) -> bool:
        return bool(self.table_log(name))

    def commit(self, writes: dict, mode: str, batch: str | None = None,
               count_rows: bool = False) -> dict | None:
        """Write several tables and make them visible in one commit.

        ``writes`` maps table names to DataFrames, or to functions that take the
        tables written before them, read back, and return one: so nothing that
        several tables need is computed twice.  A ``batch`` id that was
        committed before is skipped and None is returned; otherwise the
        version folder of each table is returned.  With ``count_rows`` the
        rows of each write are counted and kept in the log.
        """
        if batch is not None and batch in self.committed_batches():
            return None
        commit = _new_id()
        rows, versions, written = [], {}, {}
        for name, df in writes.items():
            df = df(written) if callable(df) else df
            version = _new_id()
            target = f"{self.path(name)}/{version}"
            df.write.mode("errorifexists").parquet(target)
            n = self.spark.read.parquet(target).count() if count_rows else None
            rows.append((commit, name, version, mode, batch, n, df.schema.json()))
            versions[name] = target
            written[name] = self.spark.read.schema(df.schema).parquet(target)
        log_rows = self.spark.createDataFrame(rows, _LOG_SCHEMA)
        log_rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        if self._log is not None:
            self._log = self._log + sorted(log_rows.collect(), key=lambda r: (r.commit, r.table))
        return versions

    def replace(self, name: str, df: DataFrame, count_rows: bool = False) -> DataFrame:
        """Make ``df`` the new content of ``name`` and return it read back."""
        target = self.commit({name: df}, "replace", count_rows=count_rows)[name]
        return self.spark.read.schema(df.schema).parquet(target)

    def append(self, name: str, df: DataFrame, batch: str) -> bool:
        """Add ``df`` to ``name`` as batch ``batch`` (skipped if committed)."""
        return self.commit({name: df}, "append", batch) is not None

    def scratch(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` to a fresh folder under ``<root>/_scratch`` and read it
        back: a lineage cut for intermediate results of one run, outside the
        commit log.  Readers of some values of ``partition_by`` read only these."""
        target = f"{self.root}/_scratch/{_new_id()}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def rows_written(self, name: str) -> int | None:
        """Rows of the last committed write of ``name``, if it was counted."""
        return self.table_log(name)[-1].rows

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Committed content of ``name``: the last replacement plus the
        batches appended after it, each batch once."""
        log = self.table_log(name)
        last_replace = max((i for i, r in enumerate(log) if r.mode == "replace"), default=-1)
        seen, paths = set(), []
        for i, r in enumerate(log):
            if i < last_replace:
                continue
            if r.mode == "append":
                if r.batch in seen:
                    continue
                seen.add(r.batch)
            paths.append(f"{self.path(name)}/{r.version}")
        if schema is None and log:
            schema = T.StructType.fromJson(json.loads(log[-1].schema_json))
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def job_store(spark: SparkSession, job: str, source: str) -> TableStore:
    """The store of ``job`` run over the input folder ``source``.

    Outputs live under the shared root, in a folder named after the job and
    the input, so jobs over different inputs never see each other's tables.
    """
    name = source if "://" in source else os.path.abspath(source)
    tag = uuid.uuid5(uuid.NAMESPACE_URL, name).hex[:12]
    return TableStore(spark, f"{shared_root(spark)}/fillrate/{job}/{tag}")
