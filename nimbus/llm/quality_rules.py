"""Rule-based quality filter that runs its rules in the cheapest order.

A document is rejected by the first rule it breaks, so later rules cost nothing
for it. Each rule is timed on a sample, which also shows how many documents it
rejects; rules then run in order of rejections per second. The order changes
the work, never the verdict. Everything is DataFrame expressions.
"""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.columns import WHITE_SPACE, WORD, let, without
from nimbus.llm.tables import RunTables

SYMBOLS = "#*$%&|<>"
# Documents on which the rules are timed.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: a condition over ``text`` and the
    measures of :func:`measure`; null means that the document passes."""

    name: str
    broken: Column


def default_rules() -> list[Rule]:
    """Junk that the measures of length and repetition do not show."""
    text, letters = F.col("text"), r"[^\p{L}]+"
    lines = F.split("text", "\n")
    count = lambda mark: F.length(text) - F.length(without(text, mark))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("word_chars")),
        Rule("word length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        # In a text of a few lines one repeated heading is no sign of junk.
        Rule("repeated lines", (F.col("n_dup_lines") >= 5) & (F.col("n_dup_lines") > 0.3 * F.size(lines))),
        Rule("exclamation", count("!") > 0.5 * F.col("n_words")),
        Rule("table", count("|") > 0.2 * F.col("n_words")),
        Rule("capitals", let(F.regexp_replace(text, letters, ""), lambda x: F.length(F.regexp_replace(x, r"\p{Lu}+", ""))
                             < 0.5 * F.length(x))),
        Rule("few letters", F.length(F.regexp_replace(text, letters, "")) < 0.6 * F.col("word_chars")),
    ]


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(s, lambda x, j: (F.get(s, j + 1)["k"] == x["k"]) | (
            F.when(j > 0, F.get(s, j - 1)["k"]) == x["k"])))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # A window covers three words, or fewer where the next repeated one begins.
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return let(windows, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` and its measures: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` and ``base_failed`` (under 50 words, or more than
    half of them in repeated three-word windows). A null text is empty."""
    text = F.col("text")
    has_word = lambda line: F.length(without(line, WHITE_SPACE)) > 0
    lines = let(F.filter(F.split(text, "\n"), has_word), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), repeated_window_words(words).cast("bigint").alias("n_repeat_words")))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("id", "text", F.inline(F.array(counted)))
            .select("id", "text", "n_words", F.length(without(text, WHITE_SPACE)).cast("bigint").alias("word_chars"),
                    (F.length(text) - F.length(without(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
                    lines.cast("bigint").alias("n_dup_lines"), "n_repeat_words",
                    ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed")))


def cascade_order(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """``rules`` by documents rejected per second of work on a sample.

    The sample is measured and written once, so each rule is timed alone.
    """
    tables = RunTables(docs.sparkSession, "rule-sample")
    drawn = docs.sample(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=1)
    sample = tables.write(measure(drawn, id_col, text_col), "sample")

    def seconds_and_rejected(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    seconds_and_rejected(F.length("text") < 0)
    idle, _ = seconds_and_rejected(F.length("text") < 0)
    worth = {}
    for rule in rules:
        seconds, rejected = seconds_and_rejected(rule.broken)
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    tables.drop(sample)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def apply_quality_rules(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Measure every document and say whether it is ``kept``.

    Returns ``id_col``, the measures and ``kept``: false if ``base_failed`` or
    if any rule is broken. Null, empty and blank texts have no words and fail.
    Repeated rows are judged alike; an empty table gives no rows; other columns
    are not read.
    """
    measured = measure(docs, id_col, text_col)
    rules = default_rules() if rules is None else rules
    passed = ~F.col("base_failed")
    for rule in cascade_order(docs, rules, id_col, text_col):
        passed = passed & ~F.coalesce(rule.broken, F.lit(False))
    return measured.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", passed.alias("kept"))
