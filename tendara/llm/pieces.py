"""SentencePiece encoding and decoding: best segmentation into scored pieces, and back.

Pieces lie in a double-array trie. Of all ways to cut a text into pieces, the one with the highest
sum of log scores is taken (Viterbi); characters that no piece covers become their UTF-8 bytes. A
text is cut where no piece could reach across, at the start of a run of spaces for the usual
vocabularies, and each different part is segmented once for a batch, all parts side by side.

Spaces stand for the pieces' whitespace markers, and one is put before every text, as the model
says. Texts aren't normalised otherwise, so decoding gives back exactly what was encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.llm import hashing

MARKER = "▁"
MODEL = "piece_bpe_32k.model"
# Below the lowest score by this much: a character without a piece.
UNKNOWN_PENALTY = 10.0
BLOCK = 1 << 17


class Pieces:
    """The pieces of a model file with their trie."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.vocab_size())
        self.bytes_of = [b""] * len(ids)
        self.byte_ids = np.zeros(256, np.int32)
        known = {}
        for i in ids:
            if reader.is_byte(i):
                value = int(reader.id_to_piece(i)[1:-1], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)):
                self.bytes_of[i] = reader.id_to_piece(i).replace(MARKER, " ").encode()
                known[self.bytes_of[i]] = i
        self.scores = np.array([reader.get_score(i) for i in ids] + [0.0])
        self.unknown = len(ids)
        self.scores[self.unknown] = min(self.scores[i] for i in known.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, known))
        inner = {p[i : i + 2] for p in known for i in range(len(p) - 1)}
        # cut[a, b]: no piece has byte b right after byte a, both ASCII.
        self.cut = np.zeros((256, 256), bool)
        self.cut[:128, :128] = True
        self.cut[:, 32] = True
        for pair in inner:
            self.cut[pair[0], pair[1]] = False
        self._build(known)

    def _build(self, known: dict[bytes, int]) -> None:
        children: dict[bytes, set[int]] = {b"": set()}
        for piece in known:
            for i, byte in enumerate(piece):
                children.setdefault(piece[:i], set()).add(byte)
                children.setdefault(piece[: i + 1], set())
        size = 2 * len(children) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        # Single children fill gaps from the front; larger families are tried from the last one's place on.
        free, place, first, last = np.ones(size, bool), {b"": 0}, 256, 1
        free[:256] = False
        for prefix in sorted(children, key=len):
            at, labels = place[prefix], sorted(children[prefix])
            value[at] = known.get(prefix, -1)
            if not labels:
                continue
            while not free[first]:
                first += 1
            start = first - labels[0] if len(labels) == 1 else last
            offsets = np.array(labels)
            while True:
                if start + 256 >= len(free):
                    base, value = np.append(base, np.zeros(size, np.int32)), np.append(value, np.full(size, -1, np.int32))
                    check, free = np.append(check, np.full(size, -1, np.int32)), np.append(free, np.ones(size, bool))
                if free[start + offsets].all():
                    break
                start += 1
            last = last if len(labels) == 1 else start
            base[at] = start
            check[start + offsets], free[start + offsets] = at, False
            place.update((prefix + bytes([b]), start + b) for b in labels)
        self.base, self.check, self.value = base, np.append(check, np.full(256, -1, np.int32)), np.append(value, np.full(256, -1, np.int32))

    def _segment(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of parts (a row of bytes each, padded), in order, and how many each part has."""
        rows, width = parts.shape
        reach = min(self.longest, width)
        piece = np.full((max(reach, 4), rows, width), -1, np.int32)
        row, col = np.nonzero(np.arange(width) < lengths[:, None])
        lead = parts[row, col]
        chars = np.where(lead < 0xC0, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
        begins = (lead & 0xC0) != 0x80
        starts = row[begins], col[begins], chars[begins]
        row, col, state = starts[0], starts[1], np.zeros(int(begins.sum()), np.int32)
        for k in range(reach):
            inside = col + k < lengths[row]
            row, col, state = row[inside], col[inside], state[inside]
            to = self.base[state] + parts[row, col + k]
            found = self.check[to] == state
            row, col, state = row[found], col[found], to[found]
            piece[k, row, col] = self.value[state]
            if not len(row):
                break
        bare = piece[starts[2] - 1, starts[0], starts[1]] < 0
        piece[starts[2][bare] - 1, starts[0][bare], starts[1][bare]] = self.unknown
        best = np.full((width + 1, rows), -np.inf)
        back = np.zeros((width + 1, rows), np.int16)
        best[0] = 0
        for end in range(1, width + 1):
            for k in range(1, min(len(piece), end) + 1):
                ids = piece[k - 1, :, end - k]
                score = np.where(ids >= 0, best[end - k] + self.scores[ids], -np.inf)
                better = score > best[end]
                best[end][better], back[end][better] = score[better], k
        row, end, found = np.arange(rows), lengths.copy(), []
        while len(row):
            k = back[end, row].astype(np.int64)
            end = end - k
            ids = piece[k - 1, row, end]
            plain = ids != self.unknown
            found.append((row[plain], end[plain], ids[plain]))
            for j in range(4):
                more = ~plain & (j < k)
                found.append((row[more], end[more] + j, self.byte_ids[parts[row[more], end[more] + j]]))
            row, end = row[end > 0], end[end > 0]
        row, at, ids = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, row))
        return ids[order], np.bincount(row, minlength=rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first (and the end)."""
        data, offsets = hashing.utf8(texts)
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        new = np.ones(len(data), bool)
        new[1:] = self.cut[data[:-1], data[1:]]
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        _, one, which = np.unique(hashing.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[one]
        order = np.argsort(lengths, kind="stable")
        ids, counts, at = [], [], 0
        while at < len(order):
            width, n = int(lengths[order[at]]), 1
            step = max(1, BLOCK // max(8, 2 * width))
            rows = order[at : at + step]
            rows = rows[lengths[rows] <= max(8, 2 * width)]
            width, n = int(lengths[rows[-1]]), len(rows)
            spots = np.minimum(starts[one[rows]][:, None] + np.arange(width), len(data) - 1)
            found, each = self._segment(data[spots], lengths[rows])
            ids.append(found)
            counts.append(each)
            at += n
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        first = np.empty(len(order), np.int64)
        size = np.empty(len(order), np.int64)
        first[order], size[order] = np.cumsum(counts) - counts, counts
        size, first = size[which], first[which]
        ends_of = np.cumsum(size)
        out = ids[np.arange(ends_of[-1]) + np.repeat(first - (ends_of - size), size)]
        return out, np.concatenate([[0], ends_of])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts whose ids ``encode`` gave; bytes that aren't UTF-8 become replacement characters."""
        return [b"".join(map(self.bytes_of.__getitem__, ids[a:b].tolist()))[1:].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, n_tokens and restored (decoding gives the text again) of every row; null texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            for first, part in hashing.slices(batch.column(1)):
                ids, offsets = pieces.encode(part)
                restored = [a == (b or "") for a, b in zip(pieces.decode(ids, offsets), part.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(restored)], ["doc_id", "ids", "n_tokens", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, restored boolean")
