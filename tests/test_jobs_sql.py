"""Jobs compared with the reference SQL kept beside them, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from regevents.plans import analysis, bronze, cohorts, custom, history, manifest, profiles, specs, studies

CASES = [
    (manifest.file_inventory, manifest.FILE_INVENTORY_SQL),
    (manifest.file_stats, manifest.FILE_STATS_SQL),
    (manifest.file_read_access, manifest.FILE_READ_ACCESS_SQL),
    (manifest.exclude_dirs, manifest.EXCLUDE_DIRS_SQL),
    (manifest.extract_ref_period, manifest.EXTRACT_REF_PERIOD_SQL),
    (manifest.extract_version, manifest.EXTRACT_VERSION_SQL),
    (manifest.registry_inventory, manifest.REGISTRY_INVENTORY_SQL),
    (manifest.release_filter, manifest.RELEASE_FILTER_SQL),
    (manifest.latest_version, manifest.LATEST_VERSION_SQL),
    (manifest.version_conflicts, manifest.VERSION_CONFLICTS_SQL),
    (profiles.population_filter, profiles.POPULATION_FILTER_SQL),
    (profiles.parse_event_date, profiles.PARSE_EVENT_DATE_SQL),
    (profiles.bronze_duplicate_rows, profiles.BRONZE_DUPLICATE_ROWS_SQL),
    (profiles.id_to_category, profiles.ID_TO_CATEGORY_SQL),
    (analysis.foreign_key_check, analysis.FOREIGN_KEY_CHECK_SQL),
    (analysis.primary_key_check, analysis.PRIMARY_KEY_CHECK_SQL),
    (specs.undated_datasets, specs.UNDATED_DATASETS_SQL),
    (bronze.upper_columns, bronze.UPPER_COLUMNS_SQL),
    (custom.birth_events, custom.BIRTH_EVENTS_SQL),
    (cohorts.employer_flows, cohorts.EMPLOYER_FLOWS_SQL),
    (cohorts.person_year_panel, cohorts.PERSON_YEAR_PANEL_SQL),
    (history.cumulative_history_check, history.CUMULATIVE_HISTORY_CHECK_SQL),
    (history.release_revision_diff, history.RELEASE_REVISION_DIFF_SQL),
    (studies.employment_periods, studies.EMPLOYMENT_PERIODS_SQL),
    (studies.income_mobility, studies.INCOME_MOBILITY_SQL),
]


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 4)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_cell(v) for v in r) for r in records), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module")
def duck_small(small):
    return _duck(small)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_on_small_tables(spark, small, duck_small, job, sql):
    got = job(spark, small)
    expect = duck_small.sql(sql)
    assert got.columns == list(expect.columns)
    assert _rows(got.collect()) == _rows(expect.fetchall())


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    got = job(spark, odd)
    expect = duck_odd.sql(sql)
    assert _rows(got.collect()) == _rows(expect.fetchall())
