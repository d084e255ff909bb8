"""Quality rules whose cut-offs are certain to spare good documents.

Each rule compares one measure of a text with a cut-off. Labelled documents decide how strict
the cut-offs may be: all rules together must reject at most ``RISK`` of the good documents of a
stratum. Whole sets of cut-offs are tested in a fixed order, from loose to strict, until the first
one fails. The exact binomial tail gives the probability of as few rejections in the labelled
holdout if the true rate were higher. An order fixed beforehand needs no correction for the
number of its tests, so only the strata share the allowed error (Bonferroni). With a
probability of ``1 - ERROR`` every stratum keeps the promise. Where no set passes, the rules stay off.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.llm.staging import BLANKS, documents, staged
from regevents.operators.joins import broadcast_if_small

SYMBOLS = "#*$%&|<>"
#: All rules together may reject this share of a stratum's good documents, but for this error.
RISK, ERROR = 0.02, 0.05
#: Measure -> cut-offs, strict ones first. A text above the cut-off is rejected.
GRID = {
    "repeated": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4],
    "duplicate_lines": [0.05, 0.1, 0.2, 0.3, 0.5],
    "symbols": [0.01, 0.02, 0.05, 0.1, 0.3],
    "word_length": [7.0, 8.0, 10.0, 12.0, 15.0],
}
#: Each entry makes one rule a step stricter. What good prose hardly ever breaks comes first, so
#: that a later step can't keep it off.
ORDER = [*["symbols"] * 5, "duplicate_lines", *["word_length"] * 5, *["repeated"] * 6, *["duplicate_lines"] * 4]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows become (hash, place) pairs; sorted, equal windows are neighbours. Their places, in
    order, tell how many words they cover together.
    """
    places = F.sequence(F.lit(1), F.size(words) - 2)
    windows = F.sort_array(F.transform(places, lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i"))))
    hashes = lambda w, k: F.get(w, k)["h"]
    again = lambda w: F.filter(w, lambda x, k: (x["h"] == hashes(w, k + 1)) | (x["h"] == hashes(w, k - 1)))
    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])
    found = F.transform(F.array(windows), lambda w: covered(F.sort_array(F.transform(again(w), lambda x: x["i"]))))
    return F.when(F.size(words) >= 4, F.get(found, 0)).otherwise(0)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed``.
    NULL counts as an empty text. Columns of these names are replaced."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    plain = F.translate(text, BLANKS, " " * len(BLANKS))
    words = F.filter(F.split(plain, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, BLANKS, " " * len(BLANKS))) != "")
    return (docs.withColumn("_words", words).withColumn("_lines", lines).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        "_n_lines": F.size("_lines"),
    }).drop("_words", "_lines")
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def rule_values() -> dict[str, Column]:
    some = lambda column: F.greatest(F.col(column), F.lit(1))
    return {
        "repeated": F.col("n_repeat_words") / some("n_words"),
        "duplicate_lines": F.col("n_dup_lines") / some("_n_lines"),
        "symbols": F.col("n_symbols") / some("word_chars"),
        "word_length": F.col("word_chars") / some("n_words"),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most k of n) at a rate of p, summed over logarithms, so that no n is too large."""
    odds = F.lit(p / (1 - p))
    start = n * F.log(F.lit(1 - p))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * odds)
        high = F.greatest(term, acc["sum"])
        return F.struct(term.alias("term"), (high + F.log(F.exp(term - high) + F.exp(acc["sum"] - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, F.struct(start.alias("term"), start.alias("sum")), add, lambda acc: acc["sum"]))


def rule_sets() -> list[dict[str, float]]:
    """Whole sets of cut-offs, loose ones first. Each adds a rule or makes one stricter."""
    left, sets = {rule: list(cutoffs) for rule, cutoffs in GRID.items()}, [{}]
    for rule in ORDER:
        sets.append(sets[-1] | {rule: left[rule].pop()})
    return sets[1:]


def safe_cutoffs(good: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum, rule, cutoff``: the cut-offs of the last rule set before the first that fails.

    ``good`` holds the measures of labelled good documents. Only counts by stratum and rule set
    are gathered.
    """
    values, sets = rule_values(), rule_sets()
    rejected = [reduce(or_, [values[rule] > cutoff for rule, cutoff in chosen.items()]) for chosen in sets]
    counts = staged(good.groupBy(F.col(stratum).alias("stratum")).agg(F.count("*").alias("n"), F.array(*[
        F.count_if(hit) for hit in rejected]).alias("hits")), "rule-tests")
    level = error / max(1, counts.count())
    tests = counts.select("stratum", "n", F.posexplode("hits").alias("place", "hits"))
    failed = F.when(binomial_tail(F.col("hits"), F.col("n"), risk) > level, F.col("place"))
    passed = tests.groupBy("stratum").agg(F.coalesce(F.min(failed), F.lit(len(sets))).alias("passed"))
    cutoffs = F.array(*[F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"))
                                  for rule, cutoff in chosen.items()]) for chosen in sets])
    return passed.where("passed > 0").select("stratum", F.inline(F.get(cutoffs, F.col("passed") - 1)))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Measures and verdict ``kept`` of every document, with the names of the ``broken`` rules.

    ``labels`` gives ``quality`` 1 to good documents, by id; repeated labels count once.
    A NULL stratum is one of its own. Without labels only the fixed base rules reject.
    """
    rows = staged(measured(docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
        F.coalesce(F.col(f"`{stratum_col}`").cast("string"), F.lit("")).alias("stratum"))).drop("text"), "measures")
    good = labels.where("quality = 1").select(F.col(f"`{id_col}`").alias("doc_id")).distinct()
    cutoffs = staged(safe_cutoffs(rows.join(good, "doc_id", "left_semi"), "stratum", risk, error), "cutoffs")
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(
        F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    broken = F.filter(F.array(*[F.when(value > F.col("cutoffs")[rule], F.lit(rule)) for rule, value in
                                rule_values().items()]), lambda rule: rule.isNotNull())
    return (rows.join(broadcast_if_small(by_stratum), "stratum", "left")
            .withColumn("broken", F.coalesce(broken, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
            .drop("cutoffs", "_n_lines"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of all documents, with cut-offs learned from the labels."""
    return judge(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
