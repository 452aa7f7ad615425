"""Whitening, hard negatives and sequence packing against plain versions, on small made-up rows with odd ones."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tendara.llm import hard_negatives, packing, whitening

VECTORS = "vec_id long, label int, embedding array<float>, tree string"


def made_up_vectors(n: int, d: int = 6) -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [float(np.float32(rng.gauss(0.2 * k, 0.4))) for k in range(d)], "x") for i in range(n)]
    # A third of the rows are equal, apart from their ids.
    rows[: n // 3] = [(i, 1, rows[-1][2], "x") for i, *_ in rows[: n // 3]]
    odd = [(n, 1, None, "x"), (n + 1, 1, [], "x"), (n + 2, 1, [None] + [0.1] * (d - 1), "x"), (n + 3, 1, [math.nan] * d, None), (n + 4, 1, [math.inf] * d, None), (n + 5, 2, [0.5], None)]
    return rows + odd


def test_whitening_equals_numpy(spark):
    rows = made_up_vectors(500)
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()}
    x = np.floor(np.array([r[2] for r in rows[:500]]) * 64).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    variances, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (apart / len(x)) @ basis[:, ::-1] / np.sqrt(variances[::-1])
    assert sorted(found) == list(range(500))
    got = np.array([found[i].whitened for i in range(500)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(6), atol=1e-8) and found[0].identity_error < 1e-8
    assert [found[i].deviation for i in range(500)] == (apart**2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, variances[::-1] / variances.sum())


def test_whitening_of_rows_without_spread(spark):
    none = spark.createDataFrame([], VECTORS)
    assert whitening.whiten(none).count() == 0
    equal = whitening.whiten(spark.createDataFrame([(1, 1, [0.5, 1e30], "x")] * 3, VECTORS)).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in equal] == [(1, 3, 0, [])] * 3


def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 100)
    rows = made_up_vectors(400) + [(None, 1, [0.1] * 6, "x"), (600, None, [0.1] * 6, "x")]
    points = np.floor(np.array([r[2] for r in rows[:400]]) * 256).astype(np.int64)
    labels = [r[1] for r in rows]
    want = []
    for a in range(0, 400, 20):
        score = (points @ points[a]).tolist()
        order = sorted(range(400), key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            want += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(near, 1)]
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want) and want


def test_hard_negatives_of_few_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0, 0.0], "x"), (2, 2, [0.5, 0.0], "x")], VECTORS)
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0
    # Repeated rows are each other's positives.
    twice = spark.createDataFrame([(1, 1, [1.0, 0.0], "x")] * 2 + [(2, 2, [0.5, 0.0], "x")], VECTORS)
    assert sorted(map(tuple, hard_negatives.mine(twice, F.col("vec_id") == 1).collect())) == [(1, 1, 1, 2, 65536, 32768)] * 2


@pytest.mark.parametrize("lengths", [[7], [1] * 30, [5, 5, 5, 5], [6, 4, 3, 3, 3, 1], [9, 8, 2, 1, 1, 7, 3, 3, 6, 5, 5, 4]])
def test_plan_places_every_document_once(lengths):
    counts = {x: lengths.count(x) for x in lengths}
    fillings = packing.plan(counts, 10)
    used = {x: sum(f.get(x, 0) * times for f, times in fillings) for x in counts}
    assert used == counts and all(sum(x * n for x, n in f.items()) <= 10 for f, _ in fillings)


def test_two_better_documents_replace_the_smallest():
    # Greedy filling takes 6 and 3; 6 with 2 and 2 leaves no gap.
    assert packing.plan({6: 1, 3: 1, 2: 2}, 10)[0] == ({6: 1, 2: 2}, 1)


def test_packed_ids_read_back(spark):
    model = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(model)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Valve", "don't", "<|endoftext|>", "é́", "日本", "12", "́x"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += [None, "", " \n\t", "a b c  d\r\ne", "word " * 1000, "same", "same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, "again", 1), (None, "no id", 1)], "doc_id long, text string, piece long")
    found = packing.pack(docs.repartition(3), model, 128)
    rows = found.filter("doc_id > 0").collect()
    for doc_id, text in list(enumerate(texts))[1:]:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [(r.start, r.length) for r in pieces] == [(128 * k, len(r.ids)) for k, r in enumerate(pieces)] and all(r.length == 128 for r in pieces[:-1])
    whole = {r.sequence_id: r.ids for r in packing.sequences(found).collect()}
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in found.collect())
    assert max(map(len, whole.values())) <= 128 and sum(map(len, whole.values())) == found.agg(F.sum("length")).first()[0]
    assert packing.pack(docs.limit(0), model).count() == 0


def test_encoding_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"word{i % 997}" for i in range(k, k + 2000)) for k in range(300)])
    encoder = packing.WordEncoder(packing.read_tokenizer())
    encoder.encode(texts[:1])
    tracemalloc.start()
    encoded = sum(n for _, n, _, _ in encoder.slices(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert encoded == len(texts) and peak < 5 * texts.nbytes
