"""Packing tokenised documents into sequences of fixed length.

Only the number of documents of each length matters for how they fit, and there are no more
lengths than tokens in a sequence. So the plan is made for the whole corpus from that small table:
a sequence is filled greedily with the longest documents that still fit, then its smallest
document gives way to the two others that fill the gap best, if they leave less of it. A filling
is used again while its documents last. Documents of a length are numbered and take their places.
"""

from __future__ import annotations

import bisect
import itertools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tendara.llm import hashing
from tendara.llm.workspace import Workspace, broadcast_if_small

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Distinct words whose ids a task remembers before it starts anew.
MOST_WORDS = 400_000
WORDS_AT_ONCE = 5_000
# Texts are encoded in slices of this many bytes (or one longer text): a task's arrays are several times as large.
SLICE_BYTES = 512 << 10


_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), 123, 125, 126]] = True


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and case: every different word is encoded once.

    Words end at white space, and before a punctuation mark that follows a letter from A to Z. No
    token goes across either. The bar doesn't count as a mark, as it is part of special tokens' names.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, raw: bytes, hashes: list[int], starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.known) > MOST_WORDS:
            self._forget()
        new = [i for i, x in enumerate(hashes) if x not in self.known]
        words = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        # The tokenizer's own results take about a kilobyte a word, so only some are held at a time.
        ids = [e.ids for i in range(0, len(words), WORDS_AT_ONCE)
               for e in self.tokenizer.encode_batch_fast(words[i : i + WORDS_AT_ONCE], add_special_tokens=False)]
        self.known.update(zip((hashes[i] for i in new), range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.int32)])

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First row, number of texts and ``encode``'s answer for each slice of the texts."""
        for row, part in hashing.slices(texts, SLICE_BYTES):
            yield row, len(part), *self.encode(part)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row and where each text's begin, each text ending in END_ID."""
        data, offsets = hashing.utf8(texts)
        raw = data.tobytes()
        if b"<|" not in raw:  # the names of special tokens are the only text whose case counts
            raw = raw.lower()
            data = np.frombuffer(raw, np.uint8)
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        breaks[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        starts, ends = hashing.spans(data, breaks)
        first = np.searchsorted(starts, offsets)
        hashes, one, which = np.unique(hashing.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        self._learn(raw, hashes, starts[one], ends[one])
        word = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[which]
        # The end of a text is a word of one id.
        begins = np.insert(self.starts[word], first[1:], len(self.ids))
        sizes = np.insert(self.starts[word + 1] - self.starts[word], first[1:], 1)
        to = np.cumsum(sizes)
        ids = np.append(self.ids, np.int32(END_ID))[np.arange(to[-1] if len(to) else 0) + np.repeat(begins - (to - sizes), sizes)]
        return ids, np.concatenate([[0], to])[first + np.arange(len(first))]


def token_pieces(docs: DataFrame, model: str, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids of every document's pieces, each of at most ``capacity`` tokens.

    ``part`` names the task that made the row and ``nth`` counts its pieces of that length.
    """
    schema = pa.schema([("part", pa.int64()), ("nth", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, made = WordEncoder(model), uuid.uuid4().int >> 65, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, n, ids, offsets in encoder.slices(batch.column(1)):
                lengths = np.diff(offsets)
                pieces = -(-lengths // capacity)
                document = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(lengths[document] - piece * capacity, capacity)
                order = np.argsort(length, kind="stable")
                size, first, count = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(first - made[size], count)
                made[size] += count
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(length), part)), pa.array(nth), batch.column(0).slice(row, n).take(pa.array(document)), pa.array(piece, pa.int32()),
                    pa.array(piece * capacity), pa.array(length), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(ids))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "part long, nth long, doc_id long, piece int, start long, length long, ids array<int>")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Fillings for documents of the given lengths and counts: documents by length, and the number of sequences filled so."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    fillings = []
    while lengths:
        filling, gap, at = {}, capacity, len(lengths)
        while (at := bisect.bisect_right(lengths, gap, hi=at) - 1) >= 0:
            length = lengths[at]
            filling[length] = min(left[length], gap // length)
            gap -= filling[length] * length
        needed = dict(filling)
        smallest = min(filling)
        if gap and sum(filling.values()) > 1 and (pair := _best_two(lengths, left, filling, smallest, gap + smallest)):
            filling[smallest] -= 1
            for length in pair:
                filling[length] = filling.get(length, 0) + 1
            filling = {length: n for length, n in filling.items() if n}
            needed = {length: max(filling.get(length, 0), needed.get(length, 0)) for length in filling | needed}
        times = 1 + min((left[length] - needed[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.pop(bisect.bisect_left(lengths, length))
        fillings.append((filling, times))
    return fillings


def _best_two(lengths: list[int], left: dict[int, int], used: dict[int, int], smallest: int, room: int) -> tuple[int, int] | None:
    """The two unused documents that fill most of ``room`` and more than ``smallest``, if any."""
    free = np.array([x for x in lengths[: bisect.bisect_left(lengths, room)] if left[x] > used.get(x, 0)], np.int64)
    if not len(free):
        return None
    # For each length, the longest other one that still fits, the same one only if there are two.
    other = np.searchsorted(free, room - free, "right") - 1
    single = np.array([left[x] - used.get(x, 0) < 2 for x in free.tolist()])
    other -= (other == np.arange(len(free))) & single
    both = np.where(other >= 0, free + free[other], 0)
    best = int(both.argmax())
    return (int(free[best]), int(free[other[best]])) if both[best] > smallest else None


def _places(fillings: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """By length and number of a document: its filling's first sequence, documents of that length in each, and where they begin."""
    rows, sequence, numbered = [], 0, {}
    for filling, times in fillings:
        offset = 0
        for length, n in filling.items():
            first = numbered.get(length, 0)
            rows.append((length, first, sequence, n, offset))
            numbered[length] = first + n * times
            offset += n * length
        sequence += times
    rows.sort()
    return dict(zip(("length", "first", "sequence", "each", "offset"), np.array(rows, np.int64).reshape(-1, 5).T))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def pack(docs: DataFrame, model: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) in its place in a sequence of at most ``capacity`` tokens.

    doc_id, piece, start, length, ids, sequence_id and offset. Documents end in END_ID; null and
    empty texts have that id alone. Only documents of more than ``capacity`` tokens are cut. Repeated
    rows and ids are documents of their own, and an empty table gives no rows. Texts are encoded in
    slices, a very long one by itself. ``model`` is the text of a tokenizer file that drops white space.
    """
    with Workspace(docs.sparkSession) as work:
        pieces = work.save(token_pieces(docs, model, capacity), "pieces")
        made = work.save(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "made")
        counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
        places = docs.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))
        earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
        begins = broadcast_if_small(work.save(made.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("begin")), "begins"))
        numbered = pieces.join(begins, ["part", "length"]).select(
            "doc_id", "piece", "start", "length", "ids", (F.col("begin") + F.col("nth")).alias("number"))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = places.value
            # Numbers of documents stay under 2^48, lengths under 2^15.
            keys = (table["length"] << 48) + table["first"]
            for batch in batches:
                length, number = (batch.column(i).to_numpy() for i in (3, 5))
                row = np.searchsorted(keys, (length << 48) + number, "right") - 1
                within = number - table["first"][row]
                each = table["each"][row]
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(table["sequence"][row] + within // each), pa.array(table["offset"][row] + within % each * length)],
                                                 ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

        return work.save(numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids array<int>, sequence_id long, offset long"), "result", keep=True)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of each whole sequence, of which none is longer than the capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def with_checksums(packed: DataFrame) -> DataFrame:
    """``pack``'s rows with the CRC-32 of their ids, as little-endian 32-bit numbers, in place of the ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            values, offsets = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(memoryview(values)[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums, *batch.columns[5:]], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return packed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset").mapInArrow(
        digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
