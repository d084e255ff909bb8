"""One run over all event specifications that goes on past those that fail.

Whether a release can be converted is known from its profile, before anything is written: the
same grouped pass that classifies the attributes counts missing dates, ids that are no number and
text where a number belongs. A release that breaks a rule is left out of that event type only, so
no partial output of it can exist. Rows without a valid date go to a quarantine table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import EventSpec, upper_ascii
from . import manifest as mf
from . import silver as sv
from .specs import validate
from .stored import SOURCES
from .workspace import Workspace, open_workspace

REPORT = ("event_name string, source_filename string, status string, n_rows long, n_population long, n_undated long, "
          "n_events long")


def with_move_out(specs: dict[str, EventSpec]) -> dict[str, EventSpec]:
    """The specifications and, where there is one for moving in, its counterpart at the end of each address spell."""
    if "MOVE_IN" not in specs:
        return specs
    return specs | {"MOVE_OUT": replace(specs["MOVE_IN"], event_name="MOVE_OUT", event_time_col="DatumEindeAdres")}


def quarantine(ws: Workspace, conv: sv.Conversion) -> None:
    """Store undated rows with event name, source file and raw date, replacing only the releases written."""
    for event, rows in conv.undated.items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("RELEASE") \
            .parquet(ws.quarantine_table(event))


def convert_dataset(ws: Workspace, dataset: str, cumulative: bool, specs: list[EventSpec]) -> list[tuple]:
    """Convert the current releases of a dataset into all its event types; one ``REPORT`` row for each pair."""
    current = sv.bronze_current(ws, dataset, cumulative)
    if not current:
        return []
    rels = sv.release_infos(ws, current, [upper_ascii(c) for c in ws.tables.rows_of(dataset).columns])
    conv = sv.convert(sv.read_bronze(ws, rels), rels, specs, isolate=True)
    sv.publish(ws, conv)
    quarantine(ws, conv)
    report = []
    for spec in specs:
        event = spec.event_name
        stored = {}
        if event in conv.events:
            stored = {r["source_filename"]: r["count"]
                      for r in sv.events_of_spec(ws, spec).groupBy("source_filename").count().collect()}
        for rel in rels:
            counts = conv.counts[rel.source_file]
            status = conv.skipped.get(event, {}).get(rel.source_file, ("converted", ""))[0]
            population = counts[f"kept|{event}"]
            undated = population - counts[f"dated|{event}"] if spec.event_time_col else 0
            report.append((event, rel.source_filename, status, counts["rows"], population, undated,
                           stored.get(rel.source_filename, 0) if status == "converted" else 0))
    return report


def build_all(ws: Workspace, specs: dict[str, EventSpec], valid: set[str]) -> DataFrame:
    """Convert every valid specification; one row per event type and release, and one per invalid specification."""
    mf.ensure(ws)
    cumulative = {r["dataset"]: bool(r["cumulative"]) for r in ws.tables.dataset_catalogue.collect()}
    report = [(name, None, "invalid_spec", None, None, None, None) for name in specs if name not in valid]
    by_dataset: dict[str, list[EventSpec]] = {}
    for name in valid:
        by_dataset.setdefault(specs[name].dataset, []).append(specs[name])
    for dataset, chosen in by_dataset.items():
        report += convert_dataset(ws, dataset, cumulative[dataset], sorted(chosen, key=lambda s: s.event_name))
    return ws.spark.createDataFrame(report, REPORT)


def refresh_events(ws: Workspace) -> DataFrame:
    """Bring the event tables up to date with the manifest and report what became of each release.

    Only releases without lineage are converted. Those that are no longer current are removed, such as a file
    with a newer version, or an older release of a dataset whose latest one holds all history.
    """
    datasets: dict[tuple[str, bool], list[str]] = {}
    for event, source in SOURCES.items():
        datasets.setdefault(source, []).append(event)
    report = []
    for (dataset, cumulative), events in datasets.items():
        before = sv.recorded(ws, events)
        sv.run(ws, dataset, events, cumulative=cumulative, skip_recorded=True)
        after = sv.recorded(ws, events)
        stored = {(r["event_name"], r["file_name"].rpartition("=")[2]): r for r in ws.lineage.read().collect()}
        n_events = {}
        for event in sorted({e for e, *_ in after}):
            for r in sv.events_of(ws, event).groupBy("RELEASE").count().collect():
                held = stored[event, r["RELEASE"]]
                n_events[event, held["source_path"], held["source_filename"]] = r["count"]
        for key in sorted(before | after):
            status = "kept" if key in before & after else "added" if key in after else "removed"
            report.append((*key, status, n_events.get(key, 0) if key in after else 0))
    return ws.spark.createDataFrame(report, "EVENT string, source_path string, source_filename string, status string, "
                                            "n_events long")


def silver_build(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Convert every event specification over all its releases and report the outcome of each."""
    ws = open_workspace(spark, folder, lake, label="build")
    t = ws.tables
    specs = with_move_out(sv.load_specs(ws))
    valid = {r["event_name"] for r in validate(t.event_specs, t.dataset_catalogue, t.file_columns)
             .where(F.col("valid")).collect()}
    if "MOVE_IN" in valid and not specs["MOVE_OUT"].problems():
        valid.add("MOVE_OUT")
    return build_all(ws, specs, valid)
