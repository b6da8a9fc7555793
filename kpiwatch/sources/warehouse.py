"""A folder of Parquet tables with append and snapshot-replace.

Parquet has no UPDATE or DELETE, so a table that must change in place
(triage, de-duplication, purges, full refreshes) is written as a new numbered
snapshot folder, ``<root>/<table>/snapshot=000002``, and readers take the
newest snapshot that finished writing (it holds ``_SUCCESS``).  A snapshot
being read is never overwritten.  Appends add files to the newest snapshot.
One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "snapshot="


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/kpiwatch/{purpose}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Tables under ``root``, read and written by name.

    The snapshot folders are named like partitions, so a table's history can
    be read directly when needed: ``spark.read.parquet(f"{root}/anomaly_log")``
    has a ``snapshot`` column.  Jobs always go through :meth:`read`, which
    returns only the newest finished snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- layout -----------------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _snapshots(self, name: str, complete_only: bool = True) -> list[int]:
        fs, p = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if not base.startswith(_PREFIX):
                continue
            if complete_only and not fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(base[len(_PREFIX):]))
        return sorted(found)

    def _snapshot_path(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/{_PREFIX}{number:06d}"

    def exists(self, name: str) -> bool:
        return bool(self._snapshots(name))

    def current_path(self, name: str) -> str | None:
        snaps = self._snapshots(name)
        return self._snapshot_path(name, snaps[-1]) if snaps else None

    # -- reads and writes -------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"warehouse table {name} has no snapshot under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next snapshot of ``name``; returns its path.

        The number follows every snapshot folder, finished or not, so a
        write that died midway (its folder has no ``_SUCCESS``) is neither
        read nor reused.
        """
        snaps = self._snapshots(name, complete_only=False)
        path = self._snapshot_path(name, (snaps[-1] + 1) if snaps else 1)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        writer.parquet(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a working snapshot that this object wrote and that nothing will read again."""
        if path not in self._written:
            raise ValueError(f"{path} was not written here")
        fs, p = self._fs(path)
        fs.delete(p, True)
        self._written.remove(path)

    def retire(self, name: str, keep: int = 2) -> None:
        """Delete the older snapshots of ``name`` that this object wrote.

        The newest ``keep`` stay, so that whoever is reading the previous one can finish.
        """
        for number in self._snapshots(name)[:-keep]:
            path = self._snapshot_path(name, number)
            if path in self._written:
                self.discard(path)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Add the rows of ``df`` to the newest snapshot of ``name``."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
