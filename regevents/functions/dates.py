"""Event dates: strptime-style patterns translated to strict Spark date parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# strptime directives that event times may use, with the digits each one takes.
_DIRECTIVES = {
    "Y": ("yyyy", r"\d{4}", None),
    "m": ("MM", r"\d{2}", ("M", r"\d{1,2}")),
    "d": ("dd", r"\d{2}", ("d", r"\d{1,2}")),
    "H": ("HH", r"\d{2}", ("H", r"\d{1,2}")),
    "M": ("mm", r"\d{2}", ("m", r"\d{1,2}")),
    "S": ("ss", r"\d{2}", ("s", r"\d{1,2}")),
}
# Years, months and days that exist. Codes such as 88888888 are common, and parsing text that is no date
# costs many times what it costs to parse a date.
_EXISTING = _DIRECTIVES | {
    "Y": ("yyyy", r"(?!0000)\d{4}", None),
    "m": ("MM", r"(?:0[1-9]|1[0-2])", ("M", r"(?:0?[1-9]|1[0-2])")),
    "d": ("dd", r"(?:0[1-9]|[12]\d|3[01])", ("d", r"(?:0?[1-9]|[12]\d|3[01])")),
}


def translate_strptime(fmt: str, directives: dict[str, tuple] = _DIRECTIVES) -> tuple[str, str]:
    """A strptime format as a Spark datetime pattern and an anchored shape regex.

    Numeric directives next to another directive take a fixed number of digits; a
    delimited month, day or time field may have one or two. Unknown directives raise.
    """
    tokens: list[tuple[str, str]] = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%":
            if i + 1 >= len(fmt):
                raise ValueError(f"dangling % in date format {fmt!r}")
            d = fmt[i + 1]
            if d == "%":
                tokens.append(("lit", "%"))
            elif d in directives:
                tokens.append(("dir", d))
            else:
                raise ValueError(f"unsupported directive %{d} in date format {fmt!r}")
            i += 2
        else:
            tokens.append(("lit", ch))
            i += 1
    pattern, shape = [], []
    for j, (kind, val) in enumerate(tokens):
        if kind == "lit":
            if val.isalpha() or val == "'":
                pattern.append("'" + val.replace("'", "''") + "'")
            else:
                pattern.append(val)
            shape.append(re.escape(val))
            continue
        fixed_p, fixed_s, loose = directives[val]
        adjacent = (j > 0 and tokens[j - 1][0] == "dir") or \
                   (j + 1 < len(tokens) and tokens[j + 1][0] == "dir")
        if loose is None or adjacent:
            pattern.append(fixed_p)
            shape.append(fixed_s)
        else:
            pattern.append(loose[0])
            shape.append(loose[1])
    return "".join(pattern), "^" + "".join(shape) + "$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def parse_date(c: Column | str, fmt: str = "%Y-%m-%d") -> Column:
    """Text to DATE by a strptime format; NULL when the text has another shape or no real date."""
    col = F.col(c) if isinstance(c, str) else c
    pattern, shape = translate_strptime(fmt, _EXISTING)
    raw = col.cast("string")
    text = strip_space(raw)
    if pattern == "yyyyMMdd":
        # Of eight characters each must be a digit, so there is nothing to trim.
        text = F.when(F.length(raw) == 8, raw).otherwise(text)
        # Registers deliver most dates so. The cast reads them several times faster than a pattern does.
        iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
        return F.when(text.rlike(shape) & (F.length(text) == 8), iso.try_cast("date"))
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def fixed_date(period: Column | str, mmdd: str) -> Column:
    """The year of a release period with a fixed month and day; the period's month is ignored."""
    col = F.col(period) if isinstance(period, str) else period
    month, day = (int(x) for x in mmdd.split("-"))
    year = F.year(col)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    if (month, day) == (2, 29):
        return F.when(leap, F.make_date(year, F.lit(month), F.lit(day)))
    return F.make_date(year, F.lit(month), F.lit(day))
