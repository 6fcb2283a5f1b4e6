"""Quality rules applied as a short-circuit cascade.

Text statistics are computed for every document.  A document that passes the
base thresholds is then held against further rules, one after another, until one
rejects it.  Their order comes from a sample: each rule is timed alone on it and
its rejections are counted, and rules with the most rejections per second run
first.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.session import Scratch

SAMPLE_ROWS = 1000
WINDOW = 5
SYMBOLS = "#*$%&|<>"
_SPACES = "\t\n\x0b\x0c\r"


# What each rule rejects, as SQL over the text and its statistics.
RULES = {
    "symbols": "n_symbols > 0.1 * word_chars",
    "repeated_lines": "n_dup_lines > 0.5 * size(split(text, '\n'))",
    "word_length": "word_chars not between 2 * n_words and 20 * n_words",
    "shouting": r"length(regexp_replace(text, '\\P{Lu}+', '')) > 0.6 * length(regexp_replace(text, '\\P{L}+', ''))",
    "few_letters": r"length(regexp_replace(text, '\\P{L}+', '')) < 0.5 * word_chars",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, however often the body uses it and wherever a filter moves it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many of an array's words lie in windows of WINDOW words that stand in it more than once."""
    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))
        return F.when(F.size(hashes) < WINDOW, 0).otherwise(_let(windows, of_windows))

    def of_windows(windows: Column) -> Column:
        # only texts in which a window repeats go on to sort their windows
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(numbered, of_numbered))

    def of_numbered(numbered: Column) -> Column:
        twice = F.filter(numbered, lambda w, i: F.coalesce(F.get(numbered, i - 1)["hash"] == w["hash"], F.lit(False))
                         | F.coalesce(F.get(numbered, i + 1)["hash"] == w["hash"], F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda w: w["start"])), of_starts)

    def of_starts(starts: Column) -> Column:
        # a window adds the words up to the next repeated one
        added = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(added, F.lit(0), lambda a, b: a + b)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def text_statistics(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long), replacing columns of these names.

    A word is a run of characters other than ASCII white space; n_dup_lines
    counts lines with a word that equal an earlier line; n_repeat_words counts
    the words in windows of five words that stand in the text more than once.  A
    null text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, _SPACES, " " * len(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = _let(F.array_remove(F.split(spaced, " "), ""), lambda words: F.struct(
        F.size(words).alias("n_words"), _repeated_words(words).alias("n_repeat_words")))
    statistics = {
        "n_words": F.col("words.n_words"),
        "word_chars": F.length(F.replace(spaced, F.lit(" "), F.lit(""))),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
        "n_repeat_words": F.col("words.n_repeat_words")}
    kept = [c for c in docs.columns if c not in statistics]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("text"), found.alias("words"))
    return rows.select(*[F.col(f"row.`{c}`") for c in kept], *[value.cast("long").alias(name) for name, value in statistics.items()])


def order_rules(measured: DataFrame, rules: Mapping[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by falling rejections per second on a sample; ties by name."""
    sample = Scratch(measured.limit(sample_rows), "rule-sample")
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.rows.where(rejects).count()
        gain[name] = rejected / (time.perf_counter() - began)
    sample.drop()
    return sorted(rules, key=lambda name: (-gain[name], name))


def apply_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """docs with its statistics, base_failed, failed_rule (the rule that rejected it, if any) and kept.

    base_failed: fewer than ten words, or over a fifth of them in repeated
    windows; such documents meet no further rule.  A rule whose value is null
    does not reject.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = text_statistics(docs)
    order = order_rules(measured.where(~base), rules)
    cascade = F.when(F.col("base_failed"), F.lit(None).cast("string"))
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    return measured.withColumn("base_failed", base).withColumn("failed_rule", cascade).withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
