"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.session import new_run_folder

# White space as the word rules of all operators see it: blank and the controls 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back.

    This cuts the lineage and fixes every value: a lost executor costs a reread, never a
    second evaluation that could come out differently.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs started in this block hand long texts to Python in batches of so few rows that they stay in caches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def located(docs: DataFrame) -> DataFrame:
    """``doc`` with all columns of a row, and ``row``: the file that it lies in and its place there.

    Marks on rows can then name them, however often a row is repeated. Only a table just as it was read has
    such places, so anything else is written first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = staged(docs, "rows")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), place.alias("row"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The columns of ``doc`` of all ``located`` rows but those whose ``row`` is in ``dropped``.

    What is dropped grows with the input, so it is never broadcast.
    """
    return rows.join(dropped.select("row").hint("shuffle_hash"), "row", "left_anti").select("doc.*")
