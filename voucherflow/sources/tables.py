"""A store of named tables whose versions are never changed once written.

Every write makes a new folder, and readers use the newest one that is
complete. So a stopped write leaves the table as it was, and jobs that write
the same table at the same time don't touch each other's files. A job can drop
versions that it has written and replaced itself; others stay until the owner of
the storage removes them.

Tables are also registered in Spark's catalog, so that SQL readers, views and
comments work, unless a store is a job's own.
"""

from __future__ import annotations

import itertools
import os
import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Order ids and amounts hardly shrink with Spark's defaults, so tables would take
# nearly twice the room. The newer page format stores ids without their lengths between them.
COMPACT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def resolve_work_dir(spark: SparkSession, setting: str = "spark.sql.warehouse.dir") -> str:
    """Folder for written tables: the session's warehouse unless overridden.

    ``voucherflow.warehouse.dir`` takes precedence when set, so a cluster can
    point every job at shared storage.
    """
    return spark.conf.get("voucherflow.warehouse.dir", None) or spark.conf.get(setting)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder, sorted; none if the folder doesn't exist. Any other
    failure of the storage is raised."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop)) if fs.exists(hadoop) else []


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Versions under ``path`` whose write has finished, oldest first."""
    return [v for v in folders(spark, path) if "_SUCCESS" in folders(spark, f"{path}/{v}")]


def new_version(run: str) -> str:
    """A name that sorts after those of earlier versions."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{run}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. When
    neither is set, a local run uses a folder under the work folder; on a
    cluster that could be a disk other machines can't see, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to storage that all machines share")
    return os.path.join(resolve_work_dir(spark), "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's checkpoint
    folder when one is set, else use one under the work folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's state."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the cluster's checkpoint folder and
    read it back.

    A job that uses the same intermediate rows in several branches reads
    them from storage instead of recomputing the chain, and the written
    table cuts the lineage, so a lost executor never forces a recompute
    from the raw feeds. Reading Parquet back keeps column pruning for each
    branch.
    """
    path = new_run_dir(spark, purpose)
    df.write.options(**COMPACT).parquet(path)
    return spark.read.parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def drop_finished_shuffles(spark: SparkSession) -> None:
    """From now on, remove each query's shuffle files when it ends. This suits jobs
    that store their results; others would compute a shuffle again."""
    spark.conf.set(SHUFFLE_CLEANUP, "true")


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a table and reads it back, as :func:`materialize`
    does, for tables that nothing needs after the block.

    They are removed at its end, and the shuffle files of each query as soon as
    its result is stored. What the block returns must therefore be stored
    elsewhere before.
    """
    folder, count, before = new_run_dir(spark, purpose), itertools.count(), spark.conf.get(SHUFFLE_CLEANUP)

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(count)}"
        df.write.options(**COMPACT).parquet(path)
        return spark.read.parquet(path)

    drop_finished_shuffles(spark)
    try:
        yield store
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has made itself."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)


def register_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish a report as a permanent view stored as SQL text, so every read
    re-plans against the current state of the tables it names."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


class TableStore:
    """Named tables under ``root``; ``database.table`` maps to ``root/database/table``.

    ``run`` names the run that writes. A stopped run can be resumed under its
    name: :meth:`finished` tells which tables it has written. Within a run,
    reads return what the run itself wrote, whatever others write meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None, catalog: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run or uuid.uuid4().hex
        self.catalog = catalog
        self.written: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def exists(self, name: str) -> bool:
        return bool(complete_versions(self.spark, self.path(name)))

    def finished(self, name: str) -> bool:
        """Whether this run has written the table."""
        return any(v.endswith(f"-{self.run}") for v in complete_versions(self.spark, self.path(name)))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return a reader of the stored rows."""
        location = f"{self.path(name)}/{new_version(self.run)}"
        df.write.options(**COMPACT).parquet(location)
        self.written.setdefault(name, []).append(location)
        if self.catalog:
            self._register(name, location)
        return self.spark.read.parquet(location)

    def drop_replaced(self, name: str, keep: int = 1) -> list[str]:
        """Remove the versions of a table that this object has written, but for the
        newest ``keep``. Returns the folders of older versions that it hasn't written,
        which are for the storage's owner to remove."""
        written = self.written.get(name, [])
        newest = f"{self.path(name)}/{complete_versions(self.spark, self.path(name))[-1]}"
        for location in written[:-keep]:
            remove_folder(self.spark, location)
        self.written[name] = written[-keep:]
        stored = [f"{self.path(name)}/{v}" for v in folders(self.spark, self.path(name))]
        return [location for location in stored if location not in self.written[name] and location < newest]

    def read(self, name: str) -> DataFrame:
        """This run's version of a table, else the newest one."""
        versions = complete_versions(self.spark, self.path(name))
        if not versions:
            raise FileNotFoundError(f"no complete version of {name} under {self.root}")
        own = [v for v in versions if v.endswith(f"-{self.run}")]
        return self.spark.read.parquet(f"{self.path(name)}/{(own or versions)[-1]}")

    def _register(self, name: str, location: str) -> None:
        """Point the catalog's table at a version. Readers see the old one or the
        new one; only a change of columns makes the table anew."""
        if "." in name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        columns = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
        written = columns(self.spark.read.parquet(location))
        for attempt in range(5):
            try:
                if not self.spark.catalog.tableExists(name):
                    self.spark.catalog.createTable(name, path=location, source="parquet")
                elif columns(self.spark.table(name)) == written:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                    self.spark.catalog.refreshTable(name)
                else:
                    # Dropping an external table leaves its files.
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                    continue
                return
            except AnalysisException as error:
                # Another job has made or dropped the table in between.
                if attempt == 4 or not re.search("ALREADY_EXISTS|NOT_FOUND", error.getCondition() or ""):
                    raise
        raise RuntimeError(f"{name} could not be registered: other jobs keep changing its columns")
