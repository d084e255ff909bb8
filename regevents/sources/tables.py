"""The input tables of a registry workspace, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Raw row tables: the stacked rows of each release, with ``source_file`` naming the file.
ROW_TABLES = {
    "WERKBAANTAB": "job_spells",
    "INKOMENTAB": "income_years",
    "ADRESHISTBUS": "address_spells",
    "VERWANTNETTAB": "kin_links",
}


@dataclass
class RegistryTables:
    """Lazy readers for the listing, headers, raw rows and configuration tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def release_files(self) -> DataFrame:
        return self.table("release_files")

    @property
    def file_columns(self) -> DataFrame:
        return self.table("file_columns")

    @property
    def dataset_catalogue(self) -> DataFrame:
        return self.table("dataset_catalogue")

    @property
    def event_specs(self) -> DataFrame:
        return self.table("event_specs")

    def rows_of(self, dataset: str) -> DataFrame:
        """Raw rows of every release of a dataset that has a row table."""
        if dataset not in ROW_TABLES:
            raise KeyError(f"dataset {dataset!r} has no raw row table")
        return self.table(ROW_TABLES[dataset])

    def datasets_with_rows(self) -> list[str]:
        return list(ROW_TABLES)


def open_tables(spark: SparkSession, folder: str) -> RegistryTables:
    return RegistryTables(spark, folder)
