"""Quality rules as a short-circuit cascade.

A text is rejected by the first rule that it fails; later rules are then not
computed.  So the order of the rules sets the price of the whole pass: rules
that reject much for little work come first.  Work and rejections are measured
on a sample of rows.  The order never changes which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.llm.common import WHITE_SPACE, let, words


@dataclass(frozen=True)
class Rule:
    """A named condition that is true for texts to reject; null counts as false."""

    name: str
    rejects: Column


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, WHITE_SPACE, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(found: Column, window: int = 3) -> Column:
    """Words of the array `found` that lie in a run of `window` words found twice or more.

    Runs are sorted by hash, so equal runs become neighbours; a text costs n log n, however
    often it repeats itself.
    """

    def in_repeats(runs: Column) -> Column:
        same = lambda x, i: F.get(runs, i)["run"] == x["run"]
        twice = F.filter(runs, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
        covered = F.flatten(F.transform(twice, lambda x: F.array(*[x["at"] + k for k in range(window)])))
        return F.size(F.array_distinct(covered)).cast("long")

    def places(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)  # as in most texts; the sort is then left out
        return F.when(none, F.lit(0).cast("long")).otherwise(let(F.sort_array(placed), in_repeats))

    def runs_of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) > window, let(hashes, places)).otherwise(F.lit(0).cast("long"))

    return let(found, runs_of)


def text_counts(text: Column) -> dict[str, Column]:
    """The counts of a text that isn't null, by name."""
    found = words(text)
    return {
        "n_words": F.size(found).cast("long"),
        "word_chars": word_chars(text),
        "n_symbols": symbol_count(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(found),
    }


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    No text counts as an empty one.  Columns of these names are replaced.
    """
    return docs.withColumns(text_counts(F.coalesce(F.col(text_col), F.lit(""))))


def length_rules(text_col: str = "text") -> list[Rule]:
    """Texts of under 50 words, and texts with most of their words in repeated runs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [
        Rule("few words", F.size(words(text)) < 50),
        Rule("repeated runs of words", let(words(text), lambda w: 2 * repeated_words(w) > F.size(w))),
    ]


def surface_rules(text_col: str = "text", counted: bool = False) -> list[Rule]:
    """Texts that consist of symbols, capitals, digits, overlong words or repeated lines.

    Made for languages that write spaces between words, and loose on purpose: a text that
    passes may still be poor, a text that fails is hardly prose.  With `counted`, the rules
    read the columns of with_text_counts instead of counting again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = text_counts(text)
    if counted:
        counts = {name: F.col(name) for name in counts}
    n_words = counts["n_words"]
    chars = F.greatest(counts["word_chars"], F.lit(1))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    lines = F.size(F.split(text, "\n"))
    return [
        Rule("symbols", counts["n_symbols"] * 10 > n_words),
        Rule("capitals", capitals * 2 > chars),
        Rule("digits", digits * 4 > chars),
        Rule("long words", chars > n_words * 15),
        Rule("repeated lines", counts["n_dup_lines"] * 2 > lines),
    ]


def rank_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 256) -> list[Rule]:
    """`rules` by falling rejections per second, both measured on the first `sample_rows` rows.

    Without rows the order stays.
    """
    spark = docs.sparkSession
    sample = spark.createDataFrame(docs.limit(sample_rows).toArrow(), docs.schema)

    def worth(rule: Rule) -> float:
        count = sample.agg(F.count_if(rule.rejects))
        count.collect()  # compiles the rule, so that the second run times its work alone
        began = time.perf_counter()
        rejected = count.collect()[0][0]
        return rejected / (time.perf_counter() - began)

    return sorted(rules, key=worth, reverse=True)


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the row, else null; rules after it aren't computed."""
    return reduce(
        lambda later, rule: F.when(rule.rejects, rule.name).otherwise(later), reversed(rules), F.lit(None).cast("string")
    )


def keep_prose(docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that pass every rule, with their columns as they are."""
    ranked = rank_rules(docs, rules or length_rules(text_col) + surface_rules(text_col))
    return docs.where(first_rejection(ranked).isNull())
