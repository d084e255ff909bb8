"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits, URL
schemes and words that announce an account number. Only there a small parser, one for each
kind, expands to the left and right and then validates what it found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regevents.llm.staging import documents

#: Kinds with a fixed pattern, in the order of a report.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Accounts need a cue word or an IBAN with a right check number; logins are URLs that name a user.
KINDS = (*BASE_KINDS, "account", "login")

CUES = ("iban", "account", "konto", "kontonummer", "compte", "cuenta", "rekening", "bsn", "ssn")
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:[ ]?(?:number|nummer|no|nr))?[.:# ]{0,3}((?:[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}"
                     r"(?:[ ]?[A-Z0-9]{1,3})?|[0-9](?:[ .-]?[0-9]){7,17}))(?![A-Za-z0-9])")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*")
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[^\s/\"'<>]+")


def anchors() -> ahocorasick.Automaton:
    """Anchor text -> the group of parsers to try."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "digit")
    found.add_word("@", "at")
    found.add_word("+", "plus")
    found.add_word("://", "scheme")
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, "cue")
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def n_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


class Finder:
    """Spans of personal data in one text, as (kind, start, end) in code points."""

    def __init__(self) -> None:
        self.anchors = anchors()

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Spans by kind in the order of ``KINDS``, then by start. A kind's matches never
        overlap; one that fails its validation still uses up its characters."""
        spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
        after = dict.fromkeys(KINDS, 0)

        def add(kind: str, start: int, end: int, valid: bool) -> None:
            after[kind] = end
            if valid:
                spans[kind].append((kind, start, end))

        for last, anchor in self.anchors.iter(text):
            if anchor == "digit":
                if last and "0" <= text[last - 1] <= "9":
                    continue
                if last >= after["ip"] and (m := ADDRESS.match(text, last)):
                    add("ip", last, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
                if last >= after["card"] and (m := CARD.match(text, last)):
                    digits = m[0].replace(" ", "").replace("-", "")
                    add("card", last, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
            elif anchor == "at":
                start = last
                while start > after["email"] and LOCAL.match(text[start - 1]):
                    start -= 1
                if start < last and (m := DOMAIN.match(text, last)):
                    add("email", start, m.end(), True)
            elif anchor == "plus":
                if last >= after["phone"] and (m := PHONE.match(text, last)):
                    add("phone", last, m.end(), 9 <= n_digits(m[0]) <= 15)
            elif anchor == "scheme":
                start = last - 2
                while start > after["login"] and SCHEME.fullmatch(text[start - 1]):
                    start -= 1
                if start < last - 2 and (m := LOGIN.match(text, last - 2)):
                    add("login", start, m.end(), True)
            elif last + 1 >= after["account"] and (m := ACCOUNT.match(text, last + 1)):
                add("account", m.start(1), m.end(1), m[1][0].isdigit() or iban(m[1]))
        return [span for kind in KINDS for span in spans[kind]]

    def redact(self, text: str) -> str:
        """The text with ``[KIND]`` for each span; spans that overlap share the first one's."""
        parts, at = [], 0
        for kind, start, end in sorted(self.find(text), key=lambda span: (span[1], -span[2])):
            if start >= at:
                parts += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])


@F.pandas_udf(SPANS)
def personal_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """All spans of a text; none for NULL and empty texts."""
    finder = Finder()
    for texts in batches:
        yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in finder.find(text or "")]
                         for text in texts], dtype=object)


@F.pandas_udf(T.StringType())
def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The text without personal data; NULL stays NULL."""
    finder = Finder()
    for texts in batches:
        yield texts.map(finder.redact, na_action="ignore")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the base kinds."""
    found = documents(spark, folder).select("doc_id", personal_spans("text").alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
