"""Column expressions over file paths and release file names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reference period: year, optional month, then anything without a dot up to the
# capital V of the version and an optional suffix. The leftmost match wins.
PERIOD_PATTERN = r"(\d{4})(\d{2})?[^.]*?V\d+(?:\.[^.]+)?$"
# The version: digits after a capital V, then an optional suffix, at the end of the name.
VERSION_PATTERN = r"V(\d+)(?:\.[^.]+)?$"
# Raw release files carry exactly this suffix, in one of these two spellings.
RELEASE_SUFFIX_PATTERN = r"\.(sav|SAV)$"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_ascii(c: Column | str) -> Column:
    """Upper-case ASCII letters only; accented and other characters stay."""
    return F.translate(_c(c), _LOWER, _UPPER)


def lower_ascii(c: Column | str) -> Column:
    return F.translate(_c(c), _UPPER, _LOWER)


def dir_part(path: Column | str) -> Column:
    """Everything before the last '/'."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def name_part(path: Column | str) -> Column:
    """Everything after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def name_stem(name: Column | str) -> Column:
    """A file name without its last suffix."""
    return F.regexp_replace(_c(name), r"\.[^.]*$", "")


def is_release_file(name: Column | str) -> Column:
    """True when the text after the name's last dot is exactly ``sav`` or ``SAV``."""
    return _c(name).rlike(RELEASE_SUFFIX_PATTERN)


def ref_period(name: Column | str) -> Column:
    """First of the month, 00:00 UTC, of the year and optional month in a release name.

    No month group means January; a month outside 1-12, or no match, gives NULL.
    """
    n = _c(name)
    whole = F.regexp_extract(n, PERIOD_PATTERN, 0)
    year = F.regexp_extract(n, PERIOD_PATTERN, 1).cast("int")
    month_text = F.regexp_extract(n, PERIOD_PATTERN, 2)
    month = F.when(month_text == "", F.lit(1)).otherwise(month_text.cast("int"))
    ok = (whole != "") & month.between(1, 12)
    return F.when(ok, F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0),
                                       F.lit(0), F.lit("UTC")))


def version(name: Column | str) -> Column:
    """The integer after the final capital V, or NULL."""
    digits = F.regexp_extract(_c(name), VERSION_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def below_excluded_dir(path: Column | str, root: str, patterns: list[str]) -> Column:
    """True when a directory strictly between the root and the file contains a pattern.

    Directory names are compared in lower case; the root's own components and the
    file name are not tested.
    """
    p = _c(path)
    root = root.rstrip("/")
    directory = dir_part(p)
    prefix = root + "/"
    rel = F.when(directory == root, F.lit("")) \
        .when(F.startswith(directory, F.lit(prefix)), F.substring(directory, len(prefix) + 1, 1 << 30)) \
        .otherwise(directory)
    parts = F.split(rel, "/")
    lowered = [pat.lower() for pat in patterns]
    if not lowered:
        return F.lit(False)

    def hit(d: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.contains(F.lower(d), F.lit(pat)) for pat in lowered])

    return F.exists(parts, hit)


def like_substring(c: Column | str, pattern: str) -> Column:
    """SQL LIKE '%pattern%': case-sensitive, with ``_`` and ``%`` as wildcards."""
    return _c(c).like(f"%{pattern}%")
