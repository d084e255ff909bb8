"""Events from a table that no release delivers: the caller says what its columns mean."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import CATEGORICAL, upper_ascii
from . import silver as sv
from .specs import catalogue_specs
from .workspace import Workspace, open_workspace


@dataclass(frozen=True)
class TableDescription:
    """A catalogue entry for a table without header or value labels.

    ``roles`` gives the entity of each id column, ``events`` the event type of each time variable, and
    ``classes`` the class of attributes that keep their values (``categorical``) or become numbers.
    """

    dataset: str
    primary_ids: list[str]
    secondary_ids: list[str]
    events: dict[str, str]
    roles: dict[str, str]
    date_format: str
    classes: dict[str, str] = field(default_factory=dict)


def convert_table(ws: Workspace, rows: DataFrame, about: TableDescription) -> dict[str, DataFrame]:
    """Convert ``rows`` into the described event types, store them in the lake and read them back.

    Rows without a valid date are dropped; the job fails if only 80% or fewer have one. Ids must be
    whole numbers. The events are further event types beside those of releases, with lineage.
    """
    upper = rows.toDF(*[upper_ascii(c) for c in rows.columns]).withColumn("source_file", F.lit(about.dataset))
    header = [sv.VarInfo(upper_ascii(f.name), "double" if isinstance(f.dataType, T.NumericType) else "string", None, f.name)
              for f in rows.schema]
    whole = sv.ReleaseInfo(about.dataset, about.dataset, None, None, None, header)
    entry = {"dataset": about.dataset, "primary_ids": about.primary_ids, "secondary_ids": about.secondary_ids,
             "time_variables": list(about.events)}
    roles = {upper_ascii(c): role for c, role in about.roles.items()}
    specs = catalogue_specs(entry, about.date_format, roles, about.events)
    conv = sv.convert(upper, [whole], specs, given={upper_ascii(c): cls for c, cls in about.classes.items()})
    sv.publish(ws, conv)
    return {s.event_name: sv.events_of_spec(ws, s) for s in specs}


PERSONS = TableDescription(
    dataset="PERSONS", primary_ids=["person_id"], secondary_ids=["mother_id", "father_id"], events={"birth_date": "BIRTH"},
    roles={"person_id": "person", "mother_id": "mother", "father_id": "father"}, date_format="%d-%m-%Y",
    classes=dict.fromkeys(["sex", "birth_place", "record_no"], CATEGORICAL))


def birth_events(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """BIRTH events of the person table, with both parents as relations; free text and long ids stay as they are."""
    ws = open_workspace(spark, folder, lake, label="births")
    events = convert_table(ws, ws.tables.table("persons"), PERSONS)["BIRTH"]
    return events.select("PERSON_ID", "EVENT", "DATE", "RELATIONS", "NOTE")


# Reference SQL (DuckDB) -------------------------------------------------------------------

BIRTH_EVENTS_SQL = r"""
SELECT person_id AS PERSON_ID, 'BIRTH' AS EVENT,
       CAST(try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') AS DATE) AS DATE,
       {'MOTHER_ID': mother_id, 'FATHER_ID': father_id} AS RELATIONS,
       {'SEX': sex, 'BIRTH_PLACE': birth_place, 'RECORD_NO': record_no} AS NOTE
FROM persons
WHERE regexp_full_match(birth_date, '\s*\d{2}-\d{2}-\d{4}\s*')
  AND try_strptime(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') IS NOT NULL"""
