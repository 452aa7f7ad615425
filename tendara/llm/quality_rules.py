"""Quality rules as a short-circuit cascade.

Each rule rejects documents by one measure of their text. A sample of the documents shows what
a rule costs and how many it rejects; the rules then run in order of rejections per second, and
a document that one rule rejects skips the rest. The order changes the time taken, never the
verdict. All measures are SQL expressions over the whole text.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.llm.text import bind, white_space_words

SAMPLE_ROWS = 2000
WINDOW = 3
# Limits of the rules; shares are of a document's words or lines with words.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.5
MEAN_WORD_CHARS = (2, 15)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that the text holds twice or more."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        same = lambda x, i, step: F.coalesce(F.get(found, i + step)["h"] == x["h"], F.lit(False))
        repeated = F.filter(found, lambda x, i: same(x, i, 1) | (i > 0) & same(x, F.greatest(i, F.lit(1)), -1))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["at"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
            lambda sum_, at: F.struct(at.alias("last"), (sum_["words"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("words")),
            lambda sum_: sum_["words"],
        )

    # Most texts repeat nothing, which a set of the hashes shows without sorting them.
    return bind(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), covered)))


def measures(text: Column, words: Column | None = None) -> dict[str, Column]:
    """Measures of a whole text by name; a null or blank text has 0 of everything.

    ``words`` may name a column that holds the text's words already.
    """
    words = white_space_words(text) if words is None else words
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": bind(words, _repeated_words).cast("long"),
    }


class Rule(NamedTuple):
    name: str
    rejects: Column


def quality_rules(m: dict[str, Column]) -> list[Rule]:
    """The rules over measures ``m``: expressions over a text, or columns that hold them."""
    return [
        Rule("few_words", m["n_words"] < MIN_WORDS),
        Rule("repeated_words", m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"]),
        Rule("symbols", m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"]),
        Rule("duplicate_lines", m["n_dup_lines"] > MAX_DUPLICATE_LINE_SHARE * m["n_lines"]),
        Rule("word_length", (m["word_chars"] < MEAN_WORD_CHARS[0] * m["n_words"]) | (m["word_chars"] > MEAN_WORD_CHARS[1] * m["n_words"])),
    ]


def order_rules(docs: DataFrame, rules: Callable[[dict[str, Column]], list[Rule]] = quality_rules,
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on the first ``sample_rows`` texts."""
    sample = docs.select("text").limit(sample_rows).persist()
    try:
        sample.count()
        rates = {}
        for rule in rules(measures(F.col("text"))):
            began = time.perf_counter()
            rejected = sample.select(F.count_if(rule.rejects)).first()[0]
            rates[rule.name] = (rejected + 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rates, key=rates.get, reverse=True)


def first_rejection(rules: list[Rule], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a row, null if none; later rules aren't evaluated."""
    by_name = {rule.name: rule.rejects for rule in rules}
    first, *rest = order
    return reduce(lambda chain, name: chain.when(by_name[name], name), rest, F.when(by_name[first], first))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns; null and blank texts go."""
    rules = quality_rules(measures(docs["text"]))
    return docs.filter(first_rejection(rules, order_rules(docs)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, measures and verdicts: ``base_failed`` (few or repeated words) and ``kept``."""
    m = measures(F.col("text"), F.col("words"))
    of = {name: F.col(name) for name in m}
    measured = docs.select("doc_id", "text", white_space_words(F.col("text")).alias("words")).select("doc_id", *(column.alias(name) for name, column in m.items()))
    failed = (of["n_words"] < MIN_WORDS) | (of["n_repeat_words"] > MAX_REPEATED_SHARE * of["n_words"])
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), first_rejection(quality_rules(of), order_rules(docs)).isNull().alias("kept"),
    )
