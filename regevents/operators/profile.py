"""Attribute classification: categorical or continuous, per release and variable.

A variable without value labels is continuous. So is a labelled double that is entirely NaN
or entirely NULL. Any other labelled one is categorical exactly when its distinct count
(NULL not counted, NaN counted once) is at most its number of labels ``k``.

Classification runs as two grouped aggregates over all releases at once, grouped by
``source_file`` with map-side partial aggregation, so a release holding most rows is
no hot spot. The first pass hashes values to slots and notes the slots taken. There are at
least as many values as slots taken, so a variable with more than ``k`` of them is continuous.
The second computes exact distinct sets for the others, few values each unless a variable has
thousands of labels. Only one small row per release reaches the Spark driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import CATEGORICAL, CONTINUOUS

#: Most words of 64 slots that note the values of one variable.
MAX_WORDS = 64
#: Sketches have 2 ** 14 registers, for a relative error of 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class VarInfo:
    """One variable of one release header."""

    variable: str
    readstat_type: str
    labels: dict | None = None
    original: str | None = None

    @property
    def k(self) -> int:
        return len(self.labels) if self.labels else 0

    @property
    def numeric(self) -> bool:
        return self.readstat_type == "double"

    def codes(self) -> list[float]:
        """Label values read as doubles; a value that is no number raises."""
        out = []
        for key in (self.labels or {}):
            try:
                out.append(float(key.strip()))
            except (AttributeError, ValueError):
                raise ValueError(f"label value {key!r} of {self.variable} is no number") from None
        return sorted(out)


@dataclass
class ReleaseInfo:
    """A release to convert: identity, period and its header in bronze order."""

    source_file: str
    source_filename: str
    ref_period: datetime | None
    version: int | None
    bronze_path: str | None
    variables: list[VarInfo] = field(default_factory=list)

    def var(self, name: str) -> VarInfo | None:
        for v in self.variables:
            if v.variable == name:
                return v
        return None

    @property
    def names(self) -> list[str]:
        return [v.variable for v in self.variables]

    @property
    def label(self) -> str:
        """The release's location name: year and month of its period in UTC.

        Spark hands timestamps to Python in the local time of the machine."""
        p = self.ref_period.astimezone(timezone.utc) if self.ref_period else None
        return f"{p.year:04d}-{p.month:02d}" if p else "unknown"

    @property
    def partition(self) -> str:
        """A name for the release's part of an event table; files of equal name or period differ in it."""
        return f"{self.label}-{hashlib.sha256(self.source_file.encode()).hexdigest()[:8]}"


@dataclass(frozen=True)
class Target:
    """A column to classify, over all rows or over the rows a mask keeps."""

    name: str
    column: str
    mask: Column | None = None


@dataclass
class ColumnClass:
    source_file: str
    target: str
    variable: str
    readstat_type: str
    k: int
    n_rows: int
    n_null: int
    n_nan: int
    #: Distinct values that the first pass is sure of.
    at_least: int | None
    n_distinct: int | None
    cls: str
    rule: str


def known_class(rel: ReleaseInfo, v: VarInfo, cls: str) -> ColumnClass:
    """A class that the caller gives instead of a profile."""
    if cls not in (CATEGORICAL, CONTINUOUS):
        raise ValueError(f"{v.variable}: unknown class {cls!r}")
    return ColumnClass(rel.source_file, v.variable, v.variable, v.readstat_type, v.k, 0, 0, 0, None, None, cls, "given")


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.NumericType)


def value_text(df: DataFrame, col: str) -> Column:
    """A column's values as text for distinct counting: doubles normalised, NaN once."""
    c = F.col(col)
    if _is_numeric(df, col):
        return (c.cast("double") + F.lit(0.0)).cast("string")
    return c.cast("string")


def _nan(df: DataFrame, col: str) -> Column:
    return F.coalesce(F.isnan(F.col(col)), F.lit(False)) if _is_numeric(df, col) else F.lit(False)


def _slots(k: int) -> int:
    """Slots for the values of a variable with ``k`` labels: twice as many, in words of 64."""
    return 64 * min(max(1, -(-2 * k // 64)), MAX_WORDS)


def classify(df: DataFrame, releases: list[ReleaseInfo], targets: list[Target],
             extra: dict[str, Column] | None = None) -> tuple[dict[tuple[str, str], ColumnClass], dict[str, dict]]:
    """Classify every target in every release whose header has it.

    ``df`` holds the bronze rows of all ``releases`` with a ``source_file`` column.
    ``extra`` names row conditions counted per release in the same first pass (such as
    rows with a parseable date); their counts are returned per release.

    The first pass reads labelled variables only. The second unpivots those it leaves open to
    one (release, target, value) cell per row and keeps each cell once.
    """
    extra = extra or {}
    by_file = {r.source_file: r for r in releases}
    labels = {i: max(r.var(t.column).k if r.var(t.column) else 0 for r in releases) for i, t in enumerate(targets)}
    labelled = [i for i, k in labels.items() if k > 0]
    rows = df.where(F.col("source_file").isin(list(by_file)))
    first = {}
    if labelled or extra:
        cells, counts = [], []
        for i in labelled:
            t = targets[i]
            c = F.col(t.column)
            flag = F.lit(True) if t.mask is None else F.coalesce(t.mask, F.lit(False))
            value = c.cast("double") + F.lit(0.0) if _is_numeric(df, t.column) else c
            slot = F.pmod(F.xxhash64(value), F.lit(_slots(labels[i]))).cast("int")
            cells += [flag.alias(f"f{i}"), c.isNull().alias(f"u{i}"), _nan(df, t.column).alias(f"a{i}"),
                      F.when(flag & c.isNotNull(), slot).alias(f"s{i}")]
            counts += [F.count_if(f"f{i}").alias(f"n{i}"), F.count_if(F.col(f"f{i}") & F.col(f"u{i}")).alias(f"u{i}"),
                       F.count_if(F.col(f"f{i}") & F.col(f"a{i}")).alias(f"a{i}")]
            for w in range(_slots(labels[i]) // 64):
                bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(f"s{i}") - 64 * w)
                counts.append(F.bit_or(F.when(F.col(f"s{i}").between(64 * w, 64 * w + 63), bit)).alias(f"s{i}_{w}"))
        for j, condition in enumerate(extra.values()):
            cells.append(F.coalesce(condition, F.lit(False)).alias(f"x{j}"))
            counts.append(F.count_if(f"x{j}").alias(f"x{j}"))
        first = {r["source_file"]: r for r in rows.select("source_file", *cells).groupBy("source_file").agg(*counts).collect()}

    result: dict[tuple[str, str], ColumnClass] = {}
    undecided: dict[int, list[str]] = {}
    for sf, rel in by_file.items():
        row = first.get(sf)
        for i, t in enumerate(targets):
            v = rel.var(t.column)
            if v is None:
                continue
            cc = ColumnClass(sf, t.name, v.variable, v.readstat_type, v.k, 0, 0, 0, None, None, CONTINUOUS, "no labels")
            result[(sf, t.name)] = cc
            if v.k == 0:
                continue
            cc.at_least = 0
            if row:
                cc.n_rows, cc.n_null, cc.n_nan = row[f"n{i}"], row[f"u{i}"], row[f"a{i}"]
                cc.at_least = sum(((row[f"s{i}_{w}"] or 0) % 2 ** 64).bit_count() for w in range(_slots(labels[i]) // 64))
            if cc.at_least > v.k:
                cc.rule = "distinct count above labels"
            elif v.numeric and (cc.n_nan == cc.n_rows or cc.n_null == cc.n_rows):
                cc.rule = "all missing"
            else:
                undecided.setdefault(i, []).append(sf)

    if undecided:
        cells2 = []
        for i, files in undecided.items():
            t = targets[i]
            keep = F.col("source_file").isin(files)
            keep = keep if t.mask is None else keep & F.coalesce(t.mask, F.lit(False))
            cells2.append(F.struct(F.lit(i).alias("i"), F.when(keep, value_text(df, t.column)).alias("v")))
        files_needed = sorted({f for fs in undecided.values() for f in fs})
        values = df.where(F.col("source_file").isin(files_needed)) \
            .select("source_file", F.inline(F.array(*cells2))).where(F.col("v").isNotNull()).distinct()
        second = {(r["source_file"], r["i"]): int(r["n"]) for r in
                  values.groupBy("source_file", "i").agg(F.count(F.lit(1)).alias("n")).collect()}
        for i, files in undecided.items():
            t = targets[i]
            for sf in files:
                cc = result[(sf, t.name)]
                n = second.get((sf, i), 0)
                cc.n_distinct = n
                if n <= cc.k:
                    cc.cls, cc.rule = CATEGORICAL, "distinct count within labels"
                else:
                    cc.rule = "distinct count above labels"
    extras = {sf: {name: int(first[sf][f"x{j}"]) if sf in first else 0 for j, name in enumerate(extra)} for sf in by_file}
    return result, extras


def exact_distinct(df: DataFrame, columns: list[str], group: str = "source_file") -> DataFrame:
    """Exact distinct non-NULL values per group and column, NaN counted once.

    Columns are unpivoted to text (doubles normalised so -0.0 equals 0.0); the partial
    aggregate removes repeats on the map side before the shuffle.
    """
    wide = df.select(group, *[value_text(df, c).alias(c) for c in columns])
    long = wide.unpivot(group, columns, "variable", "value").where(F.col("value").isNotNull())
    return long.groupBy(group, "variable").agg(F.count_distinct("value").alias("n_distinct"))


def column_stats(df: DataFrame, columns: list[str], group: str = "source_file",
                 rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs, NaNs and a distinct estimate per group and column.

    The columns are unpivoted first, so each aggregate row holds one sketch; NaN is one
    distinct value and NULL none.
    """
    cells = [F.struct(F.lit(c).alias("variable"), F.col(c).isNull().alias("u"), _nan(df, c).alias("a"),
                      value_text(df, c).alias("h")) for c in columns]
    long = df.select(group, F.inline(F.array(*cells)))
    return long.groupBy(group, "variable").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("u").alias("n_null"), F.count_if("a").alias("n_nan"),
        F.approx_count_distinct("h", rsd).alias("estimate"))


def value_sketches(df: DataFrame, columns: list[str], group: str = "source_file") -> DataFrame:
    """``group, variable, sketch``: a mergeable sketch of each column's different values.

    NaN is one value and NULL none. Sketches of several groups can be united with ``hll_union_agg``.
    """
    # Sketches ignore empty text, which is a value here.
    wide = df.select(group, *[F.concat(F.lit("="), value_text(df, c)).alias(c) for c in columns])
    return wide.unpivot(group, columns, "variable", "value").groupBy(group, "variable") \
        .agg(F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"))
