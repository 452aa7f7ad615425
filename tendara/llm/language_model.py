"""Language-model scores of documents by context-tree weighting over bytes.

The model predicts a text byte by byte, each byte as eight binary decisions. For every decision
it has a Krichevsky-Trofimov estimate at each depth, from no context to the last DEPTH bytes of
the text, and mixes them with the weights that context-tree weighting gives: how well a context
predicted its own history against how well its longer contexts did. Contexts run on from word to
word. A text ends with a byte of its own, so the scores are probabilities of whole texts.

Each different byte in its context, an event, is counted and scored once; documents add up the
scores of theirs. The counts come from training documents only.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendara.llm import hashing
from tendara.llm.workspace import Workspace, broadcast_if_small

DEPTH = 4
# Documents are handled in chunks of this many bytes (or one longer text), each with its own word list.
CHUNK_BYTES = 4 << 20
# Chunks take several MB each, so files hold only a few.
FILE_CHUNKS = 4
# So many scored events (16 bytes each) are sent to the tasks at once; a larger model takes several passes over the texts.
MODEL_ROWS = 4_000_000
# No UTF-8 text has this byte: it ends each text, and stands before its start.
TEXT_END = 255


def byte_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and each text's end, the DEPTH bytes before it and itself; and each text's first one."""
    data, offsets = hashing.utf8(texts)
    padded = np.insert(hashing.lower(data), np.repeat(offsets[1:], DEPTH), TEXT_END)
    padded = np.concatenate([np.full(DEPTH, TEXT_END, np.uint8), padded])
    events = np.zeros(len(padded) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        events <<= 8
        events |= padded[k : len(padded) - DEPTH + k]
    # Of the marks after a text only the first is an event.
    used = np.ones(len(events), bool)
    for k in range(1, DEPTH):
        used[offsets[1:] + DEPTH * np.arange(len(texts)) + k] = False
    return events[used], offsets[:-1] + np.arange(len(texts))


def _counted_events(docs: DataFrame) -> DataFrame:
    """Every event of the texts and how often the training texts have it (n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in (False, True):
                for _, texts in hashing.slices(batch.column(1).filter(pc.equal(batch.column(0), held)), CHUNK_BYTES):
                    events, n = np.unique(byte_events(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(events), pa.array(np.zeros_like(n) if held else n)], ["event", "n"])

    return docs.select("held", "text").mapInArrow(count, "event long, n long").groupBy("event").agg(F.sum("n").alias("n"))


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents in chunks: ids, held, text_keys, the texts' first words, each word as a place in ``words`` (hashes), and training counts."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([("chunk", pa.int64()), ("ids", longs), ("held", pa.list_(pa.bool_())), ("text_keys", longs), ("first", pa.list_(pa.int32())),
                        ("places", pa.list_(pa.int32())), ("words", longs), ("trained", longs)])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in hashing.slices(batch.column(3), CHUNK_BYTES):
                ids, held, text_keys = (batch.column(i).slice(row, len(texts)) for i in range(3))
                hashes, first = [], [np.zeros(1, np.int64)]
                for _, part in hashing.slices(texts):
                    found = hashing.words(part)
                    hashes.append(found.hashes.view(np.int64))
                    first.append(first[-1][-1] + found.first[1:])
                first = np.concatenate(first)
                words, places = np.unique(np.concatenate(hashes), return_inverse=True)
                learn = np.repeat(~held.to_numpy(zero_copy_only=False), np.diff(first))
                trained = np.bincount(places[learn], minlength=len(words))
                lists = [x if isinstance(x, pa.Array) else pa.array(x) for x in (ids, held, text_keys, first, places, words, trained)]
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), *(
                    pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x.cast(field.type.value_type)) for x, field in zip(lists, list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "held", F.xxhash64("text"), "text").mapInArrow(
        build, "chunk long, ids array<long>, held array<boolean>, text_keys array<long>, first array<int>, places array<int>, words array<long>, trained array<long>")


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x > 0, by Stirling's series at x + 7."""
    y = x + 7
    shift = sum((F.log(x + k) for k in range(1, 7)), F.log(x))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - shift


def byte_scores(events: DataFrame, work: Workspace) -> DataFrame:
    """event and log10 probability of its last byte after the bytes before it, from events and their counts n."""
    byte, context = F.col("event").bitwiseAND(F.lit(255)), F.shiftright("event", 8)
    decisions = events.select("event", "n", context.alias("context"), byte.alias("byte"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")).select(
        "event", "n", "context", F.expr("shiftright(byte | 256, 8 - i)").alias("path"), F.expr("shiftright(byte, 7 - i) & 1").alias("bit"))
    decisions = work.save(decisions, "decisions")
    one = F.sum(F.col("n") * F.col("bit"))
    level = decisions.groupBy("context", "path").agg(one.alias("ones"), (F.sum("n") - one).alias("zeros"), F.lit(0.0).alias("longer"))
    levels = []
    for depth in range(DEPTH, -1, -1):
        own = (_log_gamma(F.col("ones") + 0.5) + _log_gamma(F.col("zeros") + 0.5) - _log_gamma(F.col("ones") + F.col("zeros") + 1.0) - math.log(math.pi))
        stay = F.lit(1.0) if depth == DEPTH else 1 / (1 + F.exp(F.least(F.col("longer") - F.col("own"), F.lit(700.0))))
        top = F.greatest("own", "longer")
        mixed = F.col("own") if depth == DEPTH else math.log(0.5) + top + F.log(F.exp(F.col("own") - top) + F.exp(F.col("longer") - top))
        level = work.save(level.withColumn("own", own).select(
            "context", "path", "ones", "zeros", stay.alias("stay"), mixed.alias("mixed"), ((F.col("ones") + 0.5) / (F.col("ones") + F.col("zeros") + 1)).alias("one")), f"depth-{depth}")
        levels.append(level)
        shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * max(depth - 1, 0)) - 1))
        level = level.groupBy(shorter.alias("context"), "path").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.sum("mixed").alias("longer"))
    known = levels[0].select("context", "path", F.col("one").alias("p"))
    for depth, level in zip(range(DEPTH - 1, -1, -1), levels[1:]):
        known = (known.withColumn("short", F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1)))
                 .join(broadcast_if_small(level.select(F.col("context").alias("short"), "path", "stay", "one")), ["short", "path"])
                 .select("context", "path", (F.col("stay") * F.col("one") + (1 - F.col("stay")) * F.col("p")).alias("p")))
    chance = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return decisions.join(known, ["context", "path"]).groupBy("event").agg(F.sum(F.log10(chance)).alias("score"))


def _text_scores(docs: DataFrame, scored: DataFrame, work: Workspace) -> DataFrame:
    """text_key and score of each different text: the sum of its events' scores."""
    parts = scored.count() // MODEL_ROWS + 1
    found = []
    for part in range(parts):
        rows = scored.filter(F.pmod(F.xxhash64("event"), F.lit(parts)) == part).toArrow().sort_by("event")
        model = docs.sparkSession.sparkContext.broadcast((rows["event"].to_numpy(), rows["score"].to_numpy()))

        def add_up(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            known, scores = model.value
            for batch in batches:
                for row, texts in hashing.slices(batch.column(1)):
                    events, starts = byte_events(texts)
                    at = np.minimum(np.searchsorted(known, events), len(known) - 1)
                    sums = np.add.reduceat(np.where(known[at] == events, scores[at], 0.0), starts)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(sums)], ["text_key", "score"])

        sums = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(add_up, "text_key long, score double")
        found.append(work.save(sums.groupBy("text_key").agg(F.min("score").alias("score")), f"part-{part}"))
        model.destroy()
    return found[0] if parts == 1 else reduce(DataFrame.union, found).groupBy("text_key").agg(F.sum("score").alias("score"))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) by a model of the rows where ``held_out`` is false.

    doc_id, held_out, n_tokens (words and the text's end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by add-one word counts) and score (by the
    context tree). Null and empty texts are an end alone.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held"), "text")
    with Workspace(docs.sparkSession) as work:
        scored = work.save(byte_scores(work.save(_counted_events(docs), "events"), work), "scores")
        work.drop("events", "decisions", *(f"depth-{depth}" for depth in range(DEPTH + 1)))
        trees = _text_scores(docs, scored, work)

        chunks = work.save(_chunks(docs), "chunks", file_rows=FILE_CHUNKS)
        texts, total = chunks.select(F.coalesce(F.sum(F.size(F.filter("held", lambda x: ~x))), F.lit(0)),
                                     F.coalesce(F.sum(F.aggregate("trained", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
        same = Window.partitionBy("word")
        counted = (chunks.select("chunk", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "x")).select("chunk", "place", F.col("x.words").alias("word"), "x.trained")
                   .select("chunk", "place", F.sum("trained").over(same).alias("n"), (F.col("chunk") == F.min("chunk").over(same)).alias("first")).filter("n > 0"))
        answers = work.save(counted.groupBy("chunk").agg(F.collect_list(F.struct("place", "n")).alias("answers"), F.count_if("first").alias("seen")), "answers", file_rows=FILE_CHUNKS)
        seen = answers.select(F.coalesce(F.sum("seen"), F.lit(0))).first()[0] + (texts > 0)
        total += texts

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    ids, held, text_keys, first, places, answers = (batch.column(i)[row].values for i in range(6))
                    place, n = (answers.field(i).to_numpy() for i in range(2)) if answers is not None else (np.zeros(0, np.int64),) * 2
                    first, places = first.to_numpy(), places.to_numpy()
                    seen_n = np.zeros(places.max(initial=-1) + 1, np.int64)
                    seen_n[place] = n
                    base, known = (np.diff(np.concatenate([[0], np.cumsum(x[places])])[first]) for x in (np.log10(seen_n + 1.0), seen_n > 0))
                    tokens = np.diff(first) + 1
                    yield pa.RecordBatch.from_arrays([
                        ids, held, pa.array(tokens, pa.int64()), pa.array(known.astype(np.int64) + (texts > 0)), pa.array(np.full(len(ids), total)),
                        pa.array(base + math.log10(texts + 1) - tokens * math.log10(total + seen + 1)), text_keys],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "text_key"])

        rows = chunks.select("chunk", "ids", "held", "text_keys", "first", "places").join(answers, "chunk", "left").select(
            "ids", "held", "text_keys", "first", "places", "answers").mapInArrow(
            add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, text_key long")
        return work.save(rows.join(trees, "text_key").drop("text_key"), "result", keep=True)
