"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of four words at fixed distances, so a word that was replaced between them
doesn't matter. Seeds of all documents are joined with those of the benchmark. At each hit the
item is laid over the document, and the words around the hit that agree are counted: a passage
counts as leaked where at least ``MIN_AGREEMENT`` of up to ``REGION`` words are the same.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.llm.text import split_words
from tendara.llm.workspace import Workspace, broadcast_if_small, free_name

# Word offsets that a seed reads; the others in between are ignored.
MASKS = ((0, 1, 3, 4), (0, 2, 3, 6))
REGION = 20
MIN_AGREEMENT = 0.8
# The benchmark is matched in blocks of about this many words, so that each broadcast has a bounded size.
BLOCK_WORDS = 200_000
SEPARATORS = r"[^\p{L}\p{N}]+"


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(F.lower(text), SEPARATORS), lambda w: F.xxhash64(w))


def _seeds(words: Column, at: Column) -> Column:
    """The seeds that start at a word, one for each mask; null where a mask passes the end."""
    def seed(number: int, mask: tuple[int, ...]) -> Column:
        read = [F.get(words, at + k) for k in mask]
        return F.when(read[-1].isNotNull(), F.xxhash64(F.lit(number), *read))
    return F.array(*(seed(n, mask) for n, mask in enumerate(MASKS)))


def _benchmark_seeds(benchmark: DataFrame) -> list[DataFrame]:
    """The seeds of all items of at least as many words as a seed spans, in blocks of bounded size.

    Each has the REGION words of its item that lie around it, from ``start`` on. A long item's seeds
    are spread over the blocks.
    """
    words = F.col("item_words")
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("item_words")).filter(F.size(words) > MASKS[0][-1]).distinct()
    total = items.select(F.coalesce(F.sum(F.size(words)), F.lit(0))).first()[0]

    def place(at: Column) -> Column:
        start = F.greatest(F.lit(0), F.least(at - REGION // 3, F.size(words) - REGION))
        return F.struct(at.alias("item_at"), start.alias("start"), F.slice(words, start + 1, REGION).alias("region"), _seeds(words, at).alias("seeds"))

    places = items.select("item_id", F.size(words).alias("item_size"), F.explode(F.transform(F.sequence(F.lit(0), F.size(words) - 1), place)).alias("place"))
    seeds = places.select("item_id", "item_size", "place.item_at", "place.start", "place.region", F.explode("place.seeds").alias("seed")).filter("seed is not null")
    blocks = max(1, -(-total // BLOCK_WORDS))
    return [seeds.filter(F.pmod(F.xxhash64("item_id", "item_at"), F.lit(blocks)) == n) for n in range(blocks)]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows of documents with a benchmark passage: columns ``keep``, item_id, first_word, n_same and n_compared.

    One row for each document and item, at its best match. Null, empty and too short texts and
    items match nothing; equal rows are reported once.
    """
    words = docs.select(*keep, _word_hashes(F.col("text")).alias("words"))
    at, item_at = F.col("at"), F.col("item_at")
    found = None
    for seeds in _benchmark_seeds(benchmark):
        hits = (words.select("*", F.posexplode_outer("words").alias("at", "_"))
                .select(*keep, "words", "at", F.explode(_seeds(F.col("words"), at)).alias("seed"))
                .join(F.broadcast(seeds), "seed"))
        agree = [F.get("words", at - item_at + F.col("start") + i) == F.get("region", F.lit(i)) for i in range(REGION)]
        overlap = F.struct(
            "item_id", F.greatest(at - item_at, F.lit(0)).alias("first_word"),
            reduce(operator.add, (F.coalesce(x.cast("int"), F.lit(0)) for x in agree)).alias("n_same"),
            F.least(F.col("item_size"), F.lit(REGION)).alias("n_compared"))
        # inline_outer keeps the comparison out of the join's condition, where it would run in
        # code that is too long for the JVM to compile.
        passages = (hits.select(*keep, F.inline_outer(F.array(overlap)))
                    .filter(F.col("n_same") >= MIN_AGREEMENT * F.col("n_compared")))
        found = passages if found is None else found.unionByName(passages)
    best = F.max(F.struct("n_same", -F.col("first_word"), "n_compared")).alias("best")
    return found.groupBy(*keep, "item_id").agg(best).select(
        *keep, "item_id", (-F.col("best")["col2"]).alias("first_word"), "best.n_same", "best.n_compared")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, all columns and repeated rows as they were.

    Texts, not ids, say which rows go, so null and repeated ids do no harm; null texts stay.
    """
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text", F.length("text")))
    leaked = Workspace(docs.sparkSession).save(leaked_passages(keyed, benchmark, keep=(key,)).select(key).distinct(), "leaked", keep=True)
    return keyed.join(broadcast_if_small(leaked), key, "left_anti").select(*docs.columns)
