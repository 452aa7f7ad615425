"""Hard negatives: rows of another label that score close to an anchor's positives, but lower.

A row's score is its inner product with the anchor. Rows are packed into R-trees (sort-tile-
recursive): sorted by label and one coordinate across the cluster, then cut in each tree by one
coordinate after the other into leaves of LEAF_ROWS. From a box's lowest and highest coordinates
follow the lowest and highest scores that any row in it can have. A queue takes the most promising
box first; boxes outside the wanted scores, and boxes that can't beat the k-th best row found, are
never opened. Every anchor visits every tree, and the best rows of all trees are merged.

Trees and anchors meet by a shuffle, in as many tasks as there are trees and groups of anchors. A
task holds one tree and one batch of anchors at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendara.llm import vectors
from tendara.llm.workspace import Workspace

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
LEAF_ROWS = 128
TREE_ROWS = 20_000
FAN_OUT = 16
# Anchors that one task takes through a tree.
LANE_ANCHORS = 20_000
ANY = 1 << 62
LEAF = "tree long, leaf int, rows array<long>, ids array<long>, labels array<int>, points array<long>"
FOUND = "anchor long, rank int, score long, id long, row long"


def _tiles(points: np.ndarray, rows: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in groups of at most LEAF_ROWS, cut along one coordinate of ``order`` after the other."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not len(order):
        yield from (rows[i : i + LEAF_ROWS] for i in range(0, len(rows), LEAF_ROWS))
        return
    slabs = max(2, round(leaves ** (1 / len(order))))
    rows = rows[np.argsort(points[rows, order[0]], kind="stable")]
    size = -(-leaves // slabs) * LEAF_ROWS
    for i in range(0, len(rows), size):
        yield from _tiles(points, rows[i : i + size], order[1:])


def build_trees(rows: DataFrame, widest: int) -> DataFrame:
    """The leaves of R-trees over ``rows`` (row, vec_id, label, steps)."""
    schema = pa.schema([("tree", pa.int64()), ("leaf", pa.int32()), ("rows", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int32())), ("points", pa.list_(pa.int64()))])

    def leaves(row: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        tree, order = int(row[0]), np.argsort(-np.ptp(points, axis=0), kind="stable")
        # Labels first, smaller ids first among equals, so that a box's smallest id says more.
        start = np.lexsort((ids, labels))
        groups = list(_tiles(np.column_stack([labels, points]), start, np.concatenate([[0], order + 1])))
        pick = lambda values: [values[g].ravel() for g in groups]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(([tree] * len(groups), range(len(groups)), pick(row), pick(ids), pick(labels), pick(points)), schema)], schema=schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                part = batch.slice(at, TREE_ROWS)
                if n + len(part) > TREE_ROWS:
                    yield leaves(*(np.concatenate(x) for x in zip(*held)))
                    held, n = [], 0
                held.append((*(part.column(i).to_numpy() for i in range(3)), vectors.matrix(part.column(3))))
                n += len(part)
        if n:
            yield leaves(*(np.concatenate(x) for x in zip(*held)))

    trees = max(1, -(-rows.count() // TREE_ROWS))
    key = ("label", F.get("steps", F.lit(widest)), "vec_id")
    return rows.select("row", "vec_id", "label", "steps").repartitionByRange(trees, *key).sortWithinPartitions(*key).mapInArrow(build, LEAF)


class Tree:
    """One R-tree in memory: leaves' boxes, and above them boxes of FAN_OUT boxes each."""

    def __init__(self, leaves: list[dict]):
        self.rows, self.ids, self.labels = ([np.array(x[name]) for x in leaves] for name in ("rows", "ids", "labels"))
        self.points = [np.array(x["points"], np.int64).reshape(len(x["ids"]), -1) for x in leaves]
        self.low = [np.array([p.min(axis=0) for p in self.points])]
        self.high = [np.array([p.max(axis=0) for p in self.points])]
        self.first = [np.array([i.min() for i in self.ids])]
        # Lowest and highest label in each box.
        self.span = [np.array([(x.min(), x.max()) for x in self.labels])]
        while len(self.low[-1]) > 1:
            at = np.arange(0, len(self.low[-1]), FAN_OUT)
            self.low.append(np.minimum.reduceat(self.low[-1], at))
            self.high.append(np.maximum.reduceat(self.high[-1], at))
            self.first.append(np.minimum.reduceat(self.first[-1], at))
            span = self.span[-1]
            self.span.append(np.column_stack([np.minimum.reduceat(span[:, 0], at), np.maximum.reduceat(span[:, 1], at)]))

    def bounds(self, point: np.ndarray) -> list[tuple[list[int], list[int]]]:
        """Lowest and highest score in every box, level by level."""
        up, down = np.maximum(point, 0), np.minimum(point, 0)
        return [((low @ up + high @ down).tolist(), (high @ up + low @ down).tolist()) for low, high in zip(self.low, self.high)]

    def best(self, point: np.ndarray, bounds: list, row: int, label: int, same: bool, least: int, most: int, k: int) -> list[tuple[int, int, int]]:
        """(score, id, row) of the first ``k`` other rows with scores from ``least`` to ``most``, of the label or of other labels."""
        top = len(bounds) - 1
        queue, found = [], []

        def offer(level: int, box: int) -> None:
            low, high = bounds[level][0][box], min(bounds[level][1][box], most)
            a, b = self.span[level][box]
            fits = a <= label <= b if same else not a == b == label
            if fits and low <= most and high >= least:
                heapq.heappush(queue, (-high, int(self.first[level][box]), level, box))

        for box in range(len(bounds[top][0])):
            offer(top, box)
        while queue:
            high, first, level, box = heapq.heappop(queue)
            if len(found) == k and (high, first) > found[-1][:2]:
                break
            if level:
                for inner in range(box * FAN_OUT, min((box + 1) * FAN_OUT, len(bounds[level - 1][0]))):
                    offer(level - 1, inner)
                continue
            scores = self.points[box] @ point
            fits = (scores <= most) & (scores >= (least if len(found) < k else max(least, -found[-1][0]))) & ((self.labels[box] == label) == same) & (self.rows[box] != row)
            if fits.any():
                found = heapq.nsmallest(k, found + list(zip((-scores[fits]).tolist(), self.ids[box][fits].tolist(), self.rows[box][fits].tolist())))
        return [(-score, i, r) for score, i, r in found]


def search(leaves: DataFrame, anchors: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The best rows of each tree for every anchor, each search in ``anchors`` by itself.

    ``anchors`` has row, label, steps and ``scores``: null asks for the POSITIVES best rows of the
    same label, a list for the NEGATIVES best of other labels under each score. ``rank`` in the result
    is the score's place in the list.
    """
    trees = leaves.select("tree").distinct()
    lanes = -(-anchors.count() // LANE_ANCHORS)
    lane = F.pmod(F.xxhash64("row"), F.lit(max(lanes, 1))).cast("int")
    # The stated anchors meet every tree, as an exact search must; rows themselves are never paired.
    asked = anchors.join(trees, how="cross").select("tree", lane.alias("lane"), F.lit(-1).alias("leaf"), F.array("row").alias("rows"), F.lit(None).cast("array<long>").alias("ids"),
                                                    F.array("label").alias("labels"), F.col("steps").alias("points"), "scores")
    held = leaves.select("tree", F.explode(F.sequence(F.lit(0), F.lit(max(lanes, 1) - 1))).alias("lane"), "leaf", "rows", "ids", "labels", "points", F.lit(None).cast("array<long>").alias("scores"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pages, tree = None, [], None
        for batch in batches:
            answers = []
            for item in (x for i in range(0, len(batch), 64) for x in batch.slice(i, 64).to_pylist()):
                if (item["tree"], item["lane"]) != place:
                    place, pages, tree = (item["tree"], item["lane"]), [], None
                if item["ids"] is not None:
                    pages.append(item)
                    continue
                if tree is None:
                    tree, pages = Tree(pages), []
                row, label, point = item["rows"][0], item["labels"][0], np.array(item["points"], np.int64)
                bounds = tree.bounds(point)
                if item["scores"] is None:
                    answers += [(row, 0, *x) for x in tree.best(point, bounds, row, label, True, -ANY, ANY, POSITIVES)]
                else:
                    for rank, score in enumerate(item["scores"]):
                        # Whole scores between the two shares: the lower one rounded up, the higher one down.
                        least, most = -(-LOWEST * score // 100), HIGHEST * score // 100
                        answers += [(row, rank, *x) for x in (tree.best(point, bounds, row, label, False, least, most, NEGATIVES) if least <= most else ())]
            columns = zip(*answers) if answers else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["anchor", "rank", "score", "id", "row"])

    # Leaves come before the anchors that search them.
    met = held.unionByName(asked).repartition("tree", "lane").sortWithinPartitions("tree", "lane", F.col("ids").isNull())
    return work.save(met.mapInArrow(visit, FOUND), name)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of all trees for each search, numbered from 1 as ``place``."""
    order = Window.partitionBy("anchor", "rank").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def mine(rows: DataFrame, anchors: Column) -> DataFrame:
    """The hard negatives of each anchor and positive in ``rows`` (vec_id, label, embedding).

    Anchors are the rows where ``anchors`` holds. An anchor's positives are its POSITIVES best other
    rows of the same label. anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, the higher scores first and the smaller vec_id first among equals. Rows without a
    label, and vectors that are null, have null or non-finite entries or another length than most,
    take no part. Repeated rows are rows of their own. An empty table gives no rows.
    """
    with Workspace(rows.sparkSession) as work:
        usable = vectors.complete(rows.filter("label is not null and vec_id is not null").select(
            F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor")))
        kept = work.save(usable.select("vec_id", "label", "anchor", vectors.fixed_point("embedding", SCALE).alias("steps"), F.monotonically_increasing_id().alias("row")), "rows")
        spread = kept.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(F.stddev_pop("x").alias("spread")).orderBy(F.desc("spread"), "at").first()
        leaves = work.save(build_trees(kept, spread["at"] if spread else 0), "leaves")
        asked = kept.filter("anchor")
        none = F.lit(None).cast("array<long>")
        positives = work.save(_first(search(leaves, asked.withColumn("scores", none), work, "same"), POSITIVES), "positives")
        scores = positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("best")).select(
            F.col("anchor").alias("row"), F.transform("best", lambda x: x["score"]).alias("scores"))
        negatives = _first(search(leaves, asked.join(scores, "row"), work, "others"), NEGATIVES)
        result = (negatives.select("anchor", (F.col("rank") + 1).alias("nth"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
                  .join(positives.select("anchor", F.col("place").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "nth"])
                  .join(asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor"))
        return work.save(result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "result", keep=True)
