"""File listings: the file tree of a registry workspace as a table.

A listing has one row per file: ``file_path``, ``size_bytes``, ``modified_at`` (UTC) and
``open_error`` (NULL when the file opens). It can come from a stored table or from a
live directory tree, listed by Spark and probed for access on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("open_error", T.StringType()),
])

PERMISSION_DENIED = "permission denied"


def _probe_access(batches):
    """Executor side: try to open each file; only a permission error counts as no access."""
    import pyarrow as pa

    for batch in batches:
        paths = batch.column("file_path").to_pylist()
        errors = []
        for p in paths:
            try:
                with open(p, "rb"):
                    errors.append(None)
            except PermissionError:
                errors.append(PERMISSION_DENIED)
            except OSError as exc:
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_path"), batch.column("size_bytes"), batch.column("modified_at"),
             pa.array(errors, type=pa.string())],
            names=["file_path", "size_bytes", "modified_at", "open_error"])


def listing_from_tree(spark: SparkSession, root: str, glob: str = "*.{sav,SAV}") -> DataFrame:
    """List the files below ``root`` whose names match ``glob``, without reading contents.

    Spark's file listing skips empty files and names starting with ``_`` or ``.``.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob)
             .load(root)
             .select(F.regexp_replace("path", r"^file:", "").alias("file_path"),
                     F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at")))
    return files.mapInArrow(_probe_access, LISTING_SCHEMA)


def listing_from_table(df: DataFrame) -> DataFrame:
    """A stored listing, checked for the expected columns."""
    missing = [f.name for f in LISTING_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"listing lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])
