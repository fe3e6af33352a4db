"""Lineage cuts for iterative jobs.

Every round of an iterative graph job is written as Parquet under a work
directory and read back.  That keeps plans short (the optimizer never sees
more than one round), gives the next round exact size statistics (so Spark's
own broadcast threshold check works on real file sizes), and survives the
loss of an executor: the files live on the shared file system named by
``spark.checkpoint.dir``, not on executor-local disk.

A ``WorkDir`` removes only paths it wrote itself during the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession


def resolve_work_root(spark: SparkSession, work_dir: str | None = None) -> str:
    """The shared folder for intermediate tables.

    An explicit ``work_dir`` wins; otherwise the session's
    ``spark.checkpoint.dir`` (or the checkpoint folder set on its
    SparkContext) is used.
    """
    if work_dir:
        return work_dir.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared work folder: pass work_dir or set spark.checkpoint.dir"
        )
    return root.rstrip("/")


class WorkDir:
    """A folder of Parquet tables owned by one run of a job."""

    def __init__(self, spark: SparkSession, path: str, *, fresh: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[str] = []
        self._fresh = fresh

    @classmethod
    def create(
        cls, spark: SparkSession, work_dir: str | None = None, prefix: str = "run"
    ) -> WorkDir:
        """A new, uniquely named folder below the shared work root."""
        root = resolve_work_root(spark, work_dir)
        return cls(spark, f"{root}/spanforest-{prefix}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> WorkDir:
        """A caller-chosen folder that may hold tables of an earlier run."""
        return cls(spark, path, fresh=False)

    def child(self, prefix: str) -> WorkDir:
        """A new, uniquely named sub-folder for a nested run."""
        return WorkDir(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex[:8]}")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        p, fs = self._fs_path(self.table_path(name))
        return bool(fs.exists(p))

    def committed(self, name: str) -> bool:
        """True when a write of ``name`` finished (its _SUCCESS marker exists)."""
        p, fs = self._fs_path(self.table_path(name) + "/_SUCCESS")
        return bool(fs.exists(p))

    # -- tables ----------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        *metrics,
        partition_by: list[str] | None = None,
    ) -> tuple[DataFrame, dict]:
        """Write ``df`` as table ``name`` and read it back.

        ``metrics`` are aggregate columns evaluated by the same job through
        ``DataFrame.observe``, so counting costs no extra pass.
        """
        path = self.table_path(name)
        obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}") if metrics else None
        out = df.observe(obs, *metrics) if metrics else df
        writer = out.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if path not in self._made:
            self._made.append(path)
        values = dict(obs.get) if obs is not None else {}
        return self.spark.read.parquet(path), values

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def release_all(self) -> None:
        """Delete every table that this run wrote and still holds."""
        for path in list(self._made):
            self.release(path.removeprefix(f"{self.path}/"))

    def release(self, name: str) -> None:
        """Delete table ``name`` if this run wrote it; others are left alone."""
        path = self.table_path(name)
        if path in self._made:
            p, fs = self._fs_path(path)
            fs.delete(p, True)
            self._made.remove(path)
