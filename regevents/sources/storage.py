"""Folders on the cluster file system and snapshot tables kept as Parquet.

Parquet has no UPDATE, so a keyed table such as the manifest is a series of snapshot
folders ``v00001``, ``v00002``, ...; a new state is always written to a new folder and
becomes current once Spark has committed it, so a job never overwrites what it reads.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import new_run_folder

_VERSION_DIR = re.compile(r"^v(\d{5,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def state(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Bytes and time of the last change of a file or folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a place where there is none yet; false if it does not exist."""
    fs, old = _fs(spark, source)
    if not fs.exists(old):
        return False
    new = _fs(spark, target)[1]
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")
    return True


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a folder of its own in the shared root and read back, for use in several passes."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class SnapshotTable:
    """A keyed table stored as numbered Parquet snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        out = []
        for name in child_dirs(self.spark, self.path):
            m = _VERSION_DIR.match(name)
            if m and committed(self.spark, f"{self.path}/{name}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current() is not None

    def location(self, version: int) -> str:
        return f"{self.path}/v{version:05d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) snapshot; an empty table when none was written."""
        v = self.current() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.location(v))

    def write(self, df: DataFrame) -> int:
        """Store ``df`` as the next snapshot and return its number."""
        v = (self.current() or 0) + 1
        target = self.location(v)
        while exists(self.spark, target):
            v += 1
            target = self.location(v)
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(target)
        return v
