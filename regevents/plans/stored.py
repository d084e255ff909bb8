"""Event tables that analysis reads: stored once, and converted only where they are missing."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ..session import shared_root
from ..sources.storage import state
from . import manifest as mf
from . import silver as sv
from .workspace import Workspace, open_workspace

#: The dataset behind each event type, and whether its latest release holds all history.
SOURCES = {
    "JOB_START": ("WERKBAANTAB", False),
    "JOB_END": ("WERKBAANTAB", False),
    "INCOME": ("INKOMENTAB", False),
    "MOVE_IN": ("ADRESHISTBUS", True),
    "KIN_TIE": ("VERWANTNETTAB", False),
}


def default_lake(spark: SparkSession, folder: str) -> str:
    """The lake that all analyses of one application share for an input folder.

    Its name holds the size and age of the input tables, so changed input gets a new lake.
    """
    tables = ["release_files", "file_columns", "event_specs", "dataset_catalogue", "job_spells", "income_years",
              "address_spells", "kin_links"]
    seen = [folder, *(str(state(spark, f"{folder.rstrip('/')}/{t}.parquet")) for t in tables)]
    name = hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/regevents/events-{spark.sparkContext.applicationId}-{name}"


def event_lake(spark: SparkSession, folder: str, events: list[str], lake: str | None = None) -> Workspace:
    """A workspace whose lake holds the event tables ``events``.

    Tables that the lake's lineage lists are read as they are. Only the others are converted, all
    of one dataset in one run. Without ``lake`` the application's own one is used.
    """
    ws = open_workspace(spark, folder, lake or default_lake(spark, folder))
    stored = {r["event_name"] for r in ws.lineage.read().select("event_name").distinct().collect()}
    missing: dict[tuple[str, bool], list[str]] = {}
    for event in events:
        if event not in stored:
            missing.setdefault(SOURCES[event], []).append(event)
    if missing:
        mf.ensure(ws)
    for (dataset, cumulative), names in missing.items():
        sv.run(ws, dataset, names, cumulative=cumulative)
    return ws
