"""Quality rules on whole texts, from a threshold table to one projection.

Every measure is a ratio built from Spark's own functions; a rule is a row of
``RULES``. The compiled verdict is one column, so rules can be changed without
touching code that runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r" \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that was for with as on be at by this from or an are "
    "der die und das den von zu mit ist des ein eine im nicht auf "
    "le la les et de du en un une est que dans pour sur "
    "el los las y que por con una del se para no"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails the rule when ``measure`` lies outside [``least``, ``most``]."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean_word_chars", 1.5, 20.0),
    Rule("symbols_per_word", most=0.1),
    Rule("capital_share", most=0.3),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.6),
)


def with_let(value: Column, body) -> Column:
    """``body`` of a column that is computed once, although ``body`` uses it often."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of ``WINDOW`` words found twice or more in the text.

    Windows are compared by hash. Sorting brings equal windows together; the
    places of the repeated ones, in order, tell how many words they cover.
    """

    def covered(places: Column) -> Column:
        last = F.size(places) - 1
        gaps = F.transform(F.sequence(F.lit(0), last), lambda i: F.when(i < last, F.least(F.get(places, i + 1) - F.get(places, i), F.lit(WINDOW))).otherwise(WINDOW))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def places(found: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(found, i)["hash"] == F.get(found, j)["hash"], F.lit(False))
        again = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: same(i, i + 1) | (i > 0) & same(i, F.greatest(i - 1, F.lit(0))))
        return F.sort_array(F.transform(again, lambda i: F.get(found, i)["place"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), with_let(with_let(ordered, places), covered)).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, with_let(hashes, count)).otherwise(F.lit(0).cast("long"))


def compile_rules(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """One column that is true where every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= measures[rule.measure] >= rule.least
        if rule.most is not None:
            verdict &= measures[rule.measure] <= rule.most
    return verdict


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of every whole text and whether it passes the base limits and ``rules``.

    One row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. Null and
    blank texts have no words, so they fail; repeated rows get equal results;
    other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{BLANKS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    counted = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"),
        F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).alias("stop_words"),
        F.size("lines").alias("n_lines"),
    )
    n_words = F.greatest("n_words", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "capital_share": F.col("capitals") / F.greatest("word_chars", F.lit(1)),
        "stop_word_share": F.col("stop_words") / n_words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & compile_rules(rules, measures)).alias("kept"),
    )
