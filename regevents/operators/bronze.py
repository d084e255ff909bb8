"""Bronze form of raw release rows, and the column dictionary of each release file.

Raw rows of many releases arrive stacked, with ``source_file`` naming each row's file.
Each file's header (one row per variable) says which variables the file has and which
values it declares missing. The header is pivoted to one row per file and joined to
the rows by a size-checked broadcast, so the cleaning runs in one map-only pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import names
from ..functions.labels import labels_map
from ..model import upper_ascii
from .joins import MAX_BROADCAST_ROWS, broadcast_if_small


class NameCollisionError(ValueError):
    """Two variables of one file have the same upper-cased name."""


def header(file_columns: DataFrame) -> DataFrame:
    """File headers with the bronze (upper-cased) name of each variable, one row per variable."""
    return (file_columns
            .dropDuplicates(["source_file", "original_variable"])
            .withColumn("variable", names.upper_ascii("original_variable")))


def upper_names(file_columns: DataFrame) -> DataFrame:
    """Each variable's upper-cased name; two variables of a file colliding fail the job."""
    h = header(file_columns)
    clash = (h.groupBy("source_file", "variable").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("source_file", "variable").limit(5).collect())
    if clash:
        raise NameCollisionError("upper-cased names collide: " + "; ".join(
            f"{r['variable']} in {r['source_file']}" for r in clash))
    return h.select("source_file", "original_variable", "variable")


def check_column_names(columns: list[str]) -> dict[str, str]:
    """Map raw column names to upper-cased ones, rejecting collisions."""
    out: dict[str, str] = {}
    for c in columns:
        u = upper_ascii(c)
        if u in out.values():
            other = next(k for k, v in out.items() if v == u)
            raise NameCollisionError(f"columns {other!r} and {c!r} both become {u!r}")
        out[c] = u
    return out


def _file_rules(hdr: DataFrame, variables: list[str]) -> DataFrame:
    """One row per file: for each variable, whether the header has it and its missing values."""
    aggs = []
    for v in variables:
        is_v = F.col("variable") == v
        aggs += [F.max(is_v).alias(f"__has_{v}"),
                 F.first(F.when(is_v, F.col("missing_ranges")), ignorenulls=True).alias(f"__rng_{v}"),
                 F.first(F.when(is_v, F.col("missing_strings")), ignorenulls=True).alias(f"__str_{v}")]
    return hdr.groupBy("source_file").agg(*aggs)


def _rules_side(file_columns: DataFrame, variables: list[str], n_files: int | None) -> DataFrame:
    rules = _file_rules(header(file_columns), variables)
    if n_files is not None and n_files <= MAX_BROADCAST_ROWS:
        return F.broadcast(rules)
    return broadcast_if_small(rules)


def _hit(rows: DataFrame, raw: str, up: str) -> F.Column:
    """Whether a raw value is declared missing by its file's header."""
    v = F.col(raw)
    if isinstance(rows.schema[raw].dataType, T.NumericType):
        dv = v.cast("double")
        return F.coalesce(F.exists(F.col(f"__rng_{up}"), lambda r: dv.between(r["lo"], r["hi"])), F.lit(False))
    return F.coalesce(F.array_contains(F.col(f"__str_{up}"), v), F.lit(False))


def bronze_form(rows: DataFrame, file_columns: DataFrame, keep: tuple[str, ...] = (),
                n_files: int | None = None) -> DataFrame:
    """Raw rows in bronze form: upper-cased names, declared missing values NULL, the rest unchanged.

    A variable absent from a file's header is NULL for that file's rows. Doubles inside a
    declared range (bounds included) and strings equal to a declared missing string become
    NULL; labelled codes, NaN, empty strings and white space stay. Row order is kept, and
    ``keep`` names extra columns passed through untouched. ``n_files`` may state how many
    files the header covers, sparing the size check of the broadcast side.
    """
    raw_cols = [c for c in rows.columns if c != "source_file" and c not in keep]
    mapping = check_column_names(raw_cols)
    upper_names(file_columns)
    rules = _rules_side(file_columns, list(mapping.values()), n_files)
    joined = rows.join(rules, "source_file", "left")
    out = [F.col("source_file")] + [F.col(k) for k in keep]
    for raw, up in mapping.items():
        has = F.coalesce(F.col(f"__has_{up}"), F.lit(False))
        out.append(F.when(has & ~_hit(rows, raw, up), F.col(raw)).alias(up))
    return joined.select(*out)


def header_rules(file_columns: DataFrame, source_files: list[str]) -> dict[str, dict[str, tuple]]:
    """Each listed file's header as ``{variable: (missing ranges, missing strings)}``.

    A header has one row per variable, so this is metadata bounded by files times
    variables, never by rows. Two variables of one file with the same upper-cased name
    fail the job, as in ``upper_names``.
    """
    rows = (header(file_columns).where(F.col("source_file").isin(source_files))
            .select("source_file", "original_variable", "variable", "missing_ranges", "missing_strings")
            .collect())
    out: dict[str, dict[str, tuple]] = {}
    clashes = []
    for r in rows:
        mine = out.setdefault(r["source_file"], {})
        if r["variable"] in mine:
            clashes.append(f"{r['variable']} in {r['source_file']}")
        ranges = [(x["lo"], x["hi"]) for x in r["missing_ranges"]] if r["missing_ranges"] else []
        mine[r["variable"]] = (ranges, list(r["missing_strings"] or []))
    if clashes:
        raise NameCollisionError("upper-cased names collide: " + "; ".join(sorted(clashes)[:5]))
    return out


def release_form(rows: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """One file's rows in bronze form, its header given as ``header_rules`` of that file.

    The same result as ``bronze_form`` over a single file, computed as one projection
    with the file's missing values as literals: no join and no broadcast, so writing a
    release is a single map-only job.
    """
    mapping = check_column_names([c for c in rows.columns if c != "source_file"])
    out = [F.col("source_file")]
    for raw, up in mapping.items():
        v = F.col(raw)
        if up not in rules:
            out.append(F.lit(None).cast(rows.schema[raw].dataType).alias(up))
            continue
        ranges, strings = rules[up]
        if isinstance(rows.schema[raw].dataType, T.NumericType):
            hits = [v.cast("double").between(F.lit(lo).cast("double"), F.lit(hi).cast("double")) for lo, hi in ranges]
            hit = reduce(lambda a, b: a | b, hits) if hits else F.lit(False)
        else:
            hit = v.isin(strings) if strings else F.lit(False)
        out.append(F.when(~F.coalesce(hit, F.lit(False)), v).alias(up))
    return rows.select(*out)


def declared_missing_counts(rows: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Per file and variable with declared missing values: raw values falling inside them."""
    raw_cols = [c for c in rows.columns if c != "source_file"]
    mapping = check_column_names(raw_cols)
    hdr = header(file_columns)
    declared = hdr.where(F.col("missing_ranges").isNotNull() | F.col("missing_strings").isNotNull())
    rules = _rules_side(file_columns, list(mapping.values()), None)
    joined = rows.join(rules, "source_file", "inner")
    counts = joined.groupBy("source_file").agg(
        *[F.count_if(_hit(rows, raw, up)).alias(up) for raw, up in mapping.items()])
    long = counts.unpivot("source_file", list(mapping.values()), "variable", "n_nulled")
    return declared.select("source_file", "variable").join(long, ["source_file", "variable"], "left") \
        .select("source_file", "variable", F.coalesce("n_nulled", F.lit(0)).cast("bigint").alias("n_nulled"))


def dictionary_rows(file_columns: DataFrame) -> DataFrame:
    """Dictionary rows: both names, type, description and value labels as a map, per file."""
    h = header(file_columns)
    return h.select(
        names.dir_part("source_file").alias("source_path"),
        names.name_part("source_file").alias("source_filename"),
        "variable", "original_variable", "readstat_type", "description",
        labels_map("value_labels").alias("value_labels"))
