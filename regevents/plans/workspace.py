"""A workspace: the input tables plus the lake folder where manifest, bronze and silver live."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ..model import DICTIONARY_SCHEMA, LINEAGE_SCHEMA, MANIFEST_SCHEMA
from ..session import ensure_utc, new_run_folder
from ..sources.storage import SnapshotTable
from ..sources.tables import RegistryTables, open_tables

# Where the registry's raw files live, and directory names that hold derived copies.
REGISTRY_ROOT = "/srv/regdata"
EXCLUDE_PATTERNS = ("maatwerk", "geconverteerde")


@dataclass
class Workspace:
    """Input tables and a lake folder; logical paths such as ``/bronze/x.parquet`` live below it."""

    spark: SparkSession
    tables: RegistryTables
    lake: str
    registry_root: str = REGISTRY_ROOT
    exclude_patterns: tuple[str, ...] = EXCLUDE_PATTERNS
    notes: dict = field(default_factory=dict)

    @property
    def manifest(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.lake}/meta/manifest", MANIFEST_SCHEMA)

    @property
    def dictionary(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.lake}/meta/dictionary", DICTIONARY_SCHEMA)

    @property
    def lineage(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.lake}/meta/silver_lineage", LINEAGE_SCHEMA)

    def physical(self, logical: str) -> str:
        """The storage location of a logical lake path."""
        return self.lake.rstrip("/") + "/" + logical.lstrip("/")

    def silver_table(self, event_name: str) -> str:
        return f"{self.lake}/silver/{event_name.lower()}"

    def quarantine_table(self, event_name: str) -> str:
        """Where rows without a valid event date are kept."""
        return f"{self.lake}/quarantine/{event_name.lower()}"


def open_workspace(spark: SparkSession, folder: str, lake: str | None = None,
                   label: str = "lake") -> Workspace:
    """A workspace over the tables in ``folder`` with a fresh lake folder unless one is given."""
    ensure_utc(spark)
    return Workspace(spark, open_tables(spark, folder), lake or new_run_folder(spark, label))
