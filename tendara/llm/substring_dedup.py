"""Passages that repeat across documents, found by MinHash banding of paragraphs.

A passage may sit anywhere in a line, so line ends can't delimit what is compared. Paragraphs here
are runs of PARAGRAPH words that start where the text itself says so: at the smallest word n-gram
hash of any REACH successive starts. Two documents that share PARAGRAPH + REACH - 1 words in a row
(51) therefore share at least one whole paragraph, wherever it stands.

Paragraphs are similar if their sets of word n-grams are, by PERCENT. Bands of MinHash values (ROWS
each) make similar ones collide. The n-grams are dealt over as many bins as there are values, and
each value is the smallest of one bin. At this length one n-gram of each set may differ, which
changes two bins and so two bands at most: similar paragraphs always collide in a third one.

What collides is compared. One differing n-gram can only be the first or the last, so similar
paragraphs have all words but one in common, in a row. The exception are loops, paragraphs that have
three words in a row twice. Their sets are smaller and leave bins empty, so they also have bands of
values over all their n-grams (95 % of the pairs at a similarity of 0.8 collide), and those that
collide there are compared n-gram by n-gram.

Components of similar paragraphs form one repeated passage. Of each, the document with the
smallest id keeps its copy. The others lose theirs, with all words before and after it that
continue the passage in that document too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendara.llm import hashing
from tendara.llm.components import components
from tendara.llm.workspace import Workspace, broadcast_if_small, free_name

PARAGRAPH = 20
REACH = 32
BANDS, ROWS = 3, 2
PERCENT = 80
MEMBERS = PARAGRAPH - hashing.SHINGLE_WORDS + 1
AROUND = PARAGRAPH + 2 * (REACH - 1)
_SEEDS = hashing.mix(np.arange(1, 1 + BANDS * ROWS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def paragraph_starts(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Word positions where paragraphs start, in several texts whose first words ``first`` gives (and the end)."""
    starts = np.maximum(np.diff(first) - PARAGRAPH + 1, 0)
    # Runs of REACH starts that lie in one text have their minimum here, all others 0, which no hash equals.
    least = np.zeros(len(shingles), shingles.dtype)
    if len(shingles) >= REACH:
        within = np.zeros(len(shingles) + 1, np.int64)
        runs = np.maximum(starts - REACH + 1, 0)
        some = runs > 0
        np.add.at(within, first[:-1][some], 1)
        np.add.at(within, (first[:-1] + runs)[some], -1)
        found = _sliding(np.minimum, shingles, REACH)
        least[: len(found)] = np.where(np.cumsum(within)[: len(found)] > 0, found, 0)
    chosen = _sliding(np.maximum, np.concatenate([np.zeros(REACH - 1, least.dtype), least]), REACH) == shingles
    # In a run of one repeated word all starts tie; one for each paragraph's length is enough.
    at = np.arange(len(shingles))
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[first[:-1][first[:-1] < len(fresh)]] = True
    run = at - np.maximum.accumulate(np.where(fresh, at, 0))
    few = [a + int(np.argmin(shingles[a : a + n])) for a, n in zip(first[:-1], starts) if 0 < n < REACH]
    return np.sort(np.concatenate([np.flatnonzero(chosen & (run % PARAGRAPH == 0)), np.array(few, np.int64)]))


class Paragraphs(NamedTuple):
    """Paragraphs of several texts (start, content hash, hashes of all words but the last or first, bands), and which are loops."""

    at: np.ndarray
    whole: np.ndarray
    near: np.ndarray
    bands: np.ndarray
    loops: np.ndarray
    loop_bands: np.ndarray
    members: np.ndarray


def _banded(least: list[np.ndarray]) -> np.ndarray:
    """A key for each band of ROWS successive MinHash values."""
    keys = []
    for band in range(BANDS):
        key = np.full(len(least[0]), band, np.uint64)
        for row in range(ROWS):
            key = hashing.mix(key * np.uint64(31) + least[band * ROWS + row])
        keys.append(key)
    return np.stack(keys, 1)


def _signatures(found: hashing.Words) -> Paragraphs:
    """The paragraphs of several texts; ``loop_bands`` and ``members`` (word n-grams) have a row for each loop only."""
    words = found.hashes
    if len(words) < PARAGRAPH:
        none = np.zeros(0, np.uint64)
        return Paragraphs(np.zeros(0, np.int64), none, none.reshape(0, 2), none.reshape(0, BANDS), np.zeros(0, np.int64), none.reshape(0, BANDS),
                          none.reshape(0, MEMBERS))
    shingles = hashing.window_hashes(words, hashing.SHINGLE_WORDS)
    at = paragraph_starts(shingles, found.first)
    near = np.stack([hashing.span_hashes(words, at + k, at + k + PARAGRAPH - 1) for k in (0, 1)], 1)
    # Paragraphs start at small hashes, so those are spread anew before they choose a bin.
    members = hashing.mix(shingles ^ _SEEDS[0])[at[:, None] + np.arange(MEMBERS)]
    bins = members % np.uint64(BANDS * ROWS)
    bands = _banded([np.where(bins == i, members, ~np.uint64(0)).min(1) for i in range(BANDS * ROWS)])
    triples = np.sort(hashing.window_hashes(words, 3)[at[:, None] + np.arange(PARAGRAPH - 2)], 1)
    loops = np.flatnonzero((triples[:, 1:] == triples[:, :-1]).any(1))
    members = shingles[at[loops][:, None] + np.arange(MEMBERS)]
    least = [((members ^ seed) * np.uint64(0xBF58476D1CE4E5B9) ^ (members >> np.uint64(29))).min(1) for seed in _SEEDS]
    return Paragraphs(at, hashing.span_hashes(words, at, at + PARAGRAPH), near, bands, loops, _banded(least), members)


def _lists(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.ravel().view(np.int64)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """A row for each document (doc_id, text_key) with its paragraphs and, once more, those that are loops.

    ``joints`` are hashes of the stretches from each paragraph's start to the next one's end, with
    one from the text's start before them and one to its end after them.
    """
    longs, lists = pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64()))
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int32()), ("at", pa.list_(pa.int32())), ("whole", longs), ("near", lists),
                        ("bands", lists), ("joints", longs), ("loop", longs), ("loop_bands", lists), ("members", lists)])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in hashing.slices(batch.column(2)):
                found = hashing.words(part)
                made = _signatures(found)
                texts = np.searchsorted(made.at, found.first).astype(np.int32)
                loops = np.searchsorted(made.loops, texts).astype(np.int32)
                # Text by text: its start and its paragraphs' starts, its paragraphs' ends and its end.
                starts = np.insert(made.at, texts[:-1], found.first[:-1])
                ends = np.insert(made.at + PARAGRAPH, texts[1:], found.first[1:])
                joints = hashing.span_hashes(found.hashes, starts, ends)
                own = batch.slice(first, len(part))
                long = lambda x: pa.array(x.view(np.int64))
                columns = [(texts, pa.array(made.at - np.repeat(found.first[:-1], np.diff(texts)), pa.int32())), (texts, long(made.whole)), (texts, _lists(made.near)),
                           (texts, _lists(made.bands)),
                           (texts + np.arange(len(texts), dtype=np.int32), long(joints)),
                           (loops, long(made.whole[made.loops])), (loops, _lists(made.loop_bands)), (loops, _lists(made.members))]
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(np.diff(found.first), pa.int32()),
                                                  *(pa.ListArray.from_arrays(pa.array(a, pa.int32()), x) for a, x in columns)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        build, "doc_id long, text_key long, n_words int, at array<int>, whole array<long>, near array<array<long>>, "
               "bands array<array<long>>, joints array<long>, loop array<long>, loop_bands array<array<long>>, members array<array<long>>")


def _similar(found: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) that connect all similar paragraphs, directly or through others."""
    banded = (found.select(F.explode(F.arrays_zip("whole", "near", "bands")).alias("p"))
              .select("p.whole", "p.near", F.explode("p.bands").alias("band")))
    several = work.save(banded.groupBy("band").agg(F.min("whole").alias("a"), F.max("whole").alias("last")).filter("a != last").select("band"), "bands")
    met = work.save(banded.join(broadcast_if_small(several), "band", "left_semi").select("whole", "band", F.explode("near").alias("key")).distinct(), "near")
    shared = met.groupBy("band", "key").agg(F.min("whole").alias("a"), F.max("whole").alias("last")).filter("a != last").select("band", "key", "a")
    links = met.join(shared, ["band", "key"]).filter("whole != a").select("a", F.col("whole").alias("b"))

    loops = (found.select(F.explode(F.arrays_zip("loop", "loop_bands", "members")).alias("p")).select("p.*").dropDuplicates(["loop"])
             .select("loop", F.array_distinct("members").alias("m"), "loop_bands"))
    loops = work.save(loops, "loops")
    looped = loops.select("loop", "m", F.explode("loop_bands").alias("key"))
    both = looped.join(looped.select("key", F.col("loop").alias("other"), F.col("m").alias("n")), "key").filter("loop < other")
    common = F.size(F.array_intersect("m", "n"))
    alike = both.filter(100 * common >= PERCENT * (F.size("m") + F.size("n") - common)).select(F.col("loop").alias("a"), F.col("other").alias("b"))
    return links.union(alike)


def _surroundings(docs: DataFrame, places: DataFrame, work: Workspace) -> DataFrame:
    """``places`` (text_key, at, passage, removed) with ``around``: hashes of the paragraph's words and of REACH - 1 on each side, 0 outside the text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in hashing.slices(batch.column(0)):
                found = hashing.words(part)
                asked = batch.column(2).slice(first, len(part))
                around = []
                for start, end, places in zip(found.first[:-1], found.first[1:], asked):
                    padded = np.concatenate([np.zeros(REACH - 1, np.uint64), found.hashes[start:end], np.zeros(REACH - 1, np.uint64)])
                    at = places.values.field("at").to_numpy()
                    around.append(padded[at[:, None] + np.arange(AROUND)])
                around = np.concatenate(around)
                flat = asked.flatten()
                keys = np.repeat(batch.column(1).slice(first, len(part)).to_numpy(), asked.value_lengths().to_numpy())
                offsets = pa.py_buffer(np.arange(len(around) + 1, dtype=np.int32) * np.int32(8 * AROUND))
                yield pa.RecordBatch.from_arrays([pa.array(keys), flat.field("at"), flat.field("passage"), flat.field("removed"),
                                                  pa.Array.from_buffers(pa.binary(), len(around), [None, offsets, pa.py_buffer(around)])],
                                                 ["text_key", "at", "passage", "removed", "around"])

    asked = work.save(places.groupBy("text_key").agg(F.collect_list(F.struct("at", "passage", "removed")).alias("asked")), "asked")
    keys = broadcast_if_small(asked.select("text_key"))
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    return texts.join(asked, "text_key").select("text", "text_key", "asked").mapInArrow(
        read, "text_key long, at int, passage long, removed boolean, around binary")


def common_words(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and after each paragraph continue what it has in common with the other one.

    Rows are as in ``around``. Similar paragraphs may start one word apart.
    """
    before, after = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
    n = hashing.SHINGLE_WORDS
    for shift in (-1, 0, 1):
        same = (own == np.roll(other, shift, 1)) & (own != 0)
        if shift:
            same[:, 0 if shift > 0 else -1] = False
        run = lambda x: np.maximum(np.logical_and.accumulate(x, 1).sum(1) - n, 0)
        before = np.maximum(before, run(same[:, : REACH - 1 + n][:, ::-1]))
        after = np.maximum(after, run(same[:, REACH - 1 + PARAGRAPH - n :]))
    return before, after


def _extended(docs: DataFrame, repeated: DataFrame, work: Workspace) -> DataFrame:
    """The removed paragraphs of ``repeated`` with ``first`` and ``end`` of all words around them that the keeper has too."""
    kept = repeated.filter("not removed").groupBy("passage").agg(F.collect_set("joint_before").alias("befores"), F.collect_set("joint_after").alias("afters"))
    copies = repeated.filter("removed").join(kept, "passage").select(
        "doc_id", "text_key", "at", "passage", F.when(F.array_contains("befores", F.col("joint_before")), F.col("from")).alias("first"),
        F.when(F.array_contains("afters", F.col("joint_after")), F.col("to")).alias("end"))
    copies = work.save(copies, "copies")
    # Where the stretch to the next paragraph differs, the common words end somewhere in it.
    ends = work.save(copies.filter("first is null or end is null").select("text_key", "at", "passage").distinct(), "ends")
    keepers = repeated.filter("not removed").join(ends.select("passage").distinct(), "passage", "left_semi").select("text_key", "at", "passage").distinct()
    around = work.save(_surroundings(docs, ends.withColumn("removed", F.lit(True)).unionByName(keepers.withColumn("removed", F.lit(False))), work), "around")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(-1, AROUND)
        for batch in batches:
            before, after = common_words(matrix(batch.column(3)), matrix(batch.column(4)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(before, pa.int32()), pa.array(after, pa.int32())], ["text_key", "at", "passage", "before", "after"])

    other = around.filter("not removed").select("passage", F.col("around").alias("other")).distinct()
    reach = (around.filter("removed").join(other, "passage").select("text_key", "at", "passage", "around", "other")
             .mapInArrow(compare, "text_key long, at int, passage long, before int, after int")
             .groupBy("text_key", "at", "passage").agg(F.max("before").alias("before"), F.max("after").alias("after")))
    return copies.join(reach, ["text_key", "at", "passage"], "left").select(
        "doc_id", "text_key", "at", "passage", F.lit(True).alias("removed"), F.coalesce("first", F.col("at") - F.col("before")).alias("first"),
        F.coalesce("end", F.col("at") + PARAGRAPH + F.col("after")).alias("end"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, first_word, n_words, passage and removed of every passage that several documents have.

    Overlapping paragraphs of one document are one passage, named by its first component.
    ``removed`` is false in the document that keeps it, where the row covers whole paragraphs; in
    the others it covers all words in a row that they share with that document. Rows with the same
    id and text are one document. Null, empty and short texts have no passages.
    """
    with Workspace(docs.sparkSession) as work:
        found = work.save(paragraphs(docs), "paragraphs")
        groups = components(_similar(found, work), work, "passages").withColumnRenamed("node", "whole")
        n = F.size("at")
        places = F.transform("at", lambda at, i: F.struct(
            at.alias("at"), F.get("whole", i).alias("whole"), F.get("joints", i).alias("joint_before"), F.get("joints", i + 1).alias("joint_after"),
            F.when(i > 0, F.get("at", i - 1)).otherwise(0).alias("from"), F.when(i + 1 < n, F.get("at", i + 1) + PARAGRAPH).otherwise(F.col("n_words")).alias("to")))
        placed = (found.select("doc_id", "text_key", F.explode(places).alias("p")).select("doc_id", "text_key", "p.*")
                  .join(groups, "whole", "left").withColumn("passage", F.coalesce("component", "whole")).drop("whole", "component"))
        owner = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
        shared = placed.groupBy("passage").agg(F.min(owner).alias("keeper"), F.max(owner).alias("last")).filter("keeper != last").select("passage", "keeper")
        repeated = work.save(placed.join(shared, "passage").withColumn("removed", owner != F.col("keeper")).drop("keeper").distinct(), "repeated")
        kept = repeated.filter("not removed").select("doc_id", "text_key", "at", "passage", "removed", F.col("at").alias("first"), (F.col("at") + PARAGRAPH).alias("end"))
        order = Window.partitionBy("doc_id", "text_key", "removed").orderBy("first", "end", "at")
        so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        spans = (_extended(docs, repeated, work).unionByName(kept).withColumn("new", F.coalesce(F.col("first") > so_far, F.lit(True)).cast("int"))
                 .withColumn("span", F.sum("new").over(order)).groupBy("doc_id", "text_key", "removed", "span")
                 .agg(F.min("first").alias("first_word"), (F.max("end") - F.min("first")).alias("n_words"), F.min_by("passage", "at").alias("passage")))
        return work.save(spans.select("doc_id", "text_key", "first_word", "n_words", "passage", "removed"), "result", keep=True)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage left in one document only; columns stay, n_chars follows the text.

    Documents that have no words left go; those that had none before stay.
    """
    cut_list, cut_id, cut_key = (free_name(docs, name) for name in ("cuts", "cut_id", "cut_key"))
    cuts = (repeated_passages(docs).filter("removed").groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(cut_list)).withColumnsRenamed({"doc_id": cut_id, "text_key": cut_key}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = []
            for first, part in hashing.slices(batch.column(place)):
                found = hashing.words(part, lower=False)
                for row, (start, end, spans) in enumerate(zip(found.first[:-1], found.first[1:], batch.column(cut_list).slice(first, len(part)).to_pylist())):
                    if not spans:
                        texts.append(part[row].as_py())
                        continue
                    text, at, kept = part[row].as_py().encode(), 0, []
                    offset = found.text_starts[row]
                    for span in spans:
                        a, b = start + span["first_word"], start + span["first_word"] + span["n_words"]
                        kept.append(text[at : found.starts[a] - offset])
                        at = found.starts[b] - offset if b < end else len(text)
                    texts.append(b"".join([*kept, text[at:]]).decode().rstrip())
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns([cut_list])

    marked = docs.join(cuts, F.col("doc_id").eqNullSafe(F.col(cut_id)) & (F.xxhash64("text") == F.col(cut_key)), "left").select(*docs.columns, cut_list)
    untouched = marked.filter(F.col(cut_list).isNull()).select(*docs.columns)
    edited = marked.filter(F.col(cut_list).isNotNull()).mapInArrow(cut, docs.schema).filter("text != ''")
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return untouched.unionByName(edited)
