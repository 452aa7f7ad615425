"""Positions, paging and top-n per key without gathering a group in one task.

`number_rows` gives every row its 1-based rank in a total order, globally or
within groups. It sorts by range partitioning (a hot group is spread over
several partitions because the order ends in a unique key), numbers rows
inside each partition, and adds the row counts of earlier partitions. The
per-partition counts table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.

The sorted, numbered rows are read twice (for the counts and for the final
numbers), so they are checkpointed once to the session's checkpoint folder:
a recomputed range shuffle could choose other bounds, and the two reads must
see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendara.session import checkpoint_dir

_PART = "_rank_part"
_ROW = "_rank_row"
_GLOBAL = "_rank_global"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                within: Sequence[str] = ()) -> DataFrame:
    """Add `name`: the 1-based rank of each row by `order`, restarting per `within` group.

    `order` must end in a unique key so the rank is deterministic.
    """
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    # An explicit partition count keeps adaptive execution from merging range partitions.
    staged = (df.repartitionByRange(_partitions(df), *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)))
    checkpoint_dir(df.sparkSession)
    # Persisting first lets the checkpoint write reuse the computed rows; once
    # the checkpoint is written the cached copy is no longer read.
    cached = staged.persist(StorageLevel.MEMORY_AND_DISK)
    staged = cached.checkpoint(eager=True)
    cached.unpersist()
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = (staged.join(F.broadcast(offsets), _PART)
              .withColumn(_GLOBAL, F.col("_offset") + F.col(_ROW) + 1)
              .drop("_offset", _ROW, _PART))
    if not within:
        return ranked.withColumn(name, F.col(_GLOBAL).cast("int")).drop(_GLOBAL)
    firsts = ranked.groupBy(*within).agg(F.min(_GLOBAL).alias("_first"))
    joined = ranked.join(firsts.withColumnsRenamed({c: f"_w_{c}" for c in within}),
                         on=[ranked[c].eqNullSafe(F.col(f"_w_{c}")) for c in within])
    return (joined.withColumn(name, (F.col(_GLOBAL) - F.col("_first") + 1).cast("int"))
            .drop(_GLOBAL, "_first", *[f"_w_{c}" for c in within]))


def page_rows(df: DataFrame, order: Sequence[Column], page: int = 1, limit: int | None = None,
              name: str = "position") -> DataFrame:
    """Rows of one page with their positions; `limit=None` numbers every row.

    A page is a bounded top-k (offset + limit rows), planned as a single
    take-ordered step, so it never sorts the whole input.
    """
    if limit is None:
        return number_rows(df, order, name)
    start = (page - 1) * limit
    top = df.orderBy(*order).offset(start).limit(limit)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + start).cast("int"))


def top_n_per_key(df: DataFrame, within: Sequence[str], order: Sequence[Column], n: int,
                  name: str = "position") -> DataFrame:
    """The first n rows of each group with their 1-based position.

    A row_number filter is planned with a partial group limit before the
    shuffle, so a hot key sends at most n rows per input partition.
    """
    w = Window.partitionBy(*within).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .filter(F.col(name) <= n)
            .withColumn(name, F.col(name).cast("int")))


def first_per_key(df: DataFrame, within: Sequence[str], order: Sequence[Column | str],
                  columns: Sequence[str]) -> DataFrame:
    """The first row of each group by ascending `order` (nulls first), as an aggregate.

    `min(struct(order..., columns...))` combines partially on each mapper, so
    it is safe for hot keys. Use `Column` expressions in `order` to get other
    directions (e.g. a negated value or an is-null flag).
    """
    parts = [(o if isinstance(o, Column) else F.col(o)).alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*parts, *[F.col(c) for c in columns])).alias("_best")
    return df.groupBy(*within).agg(best).select(*within, *[F.col(f"_best.{c}").alias(c) for c in columns])


def max_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add `name`: the largest `value` among the rows strictly before each row in
    `order` (NULL for the first row), computed like `number_rows`: a running
    max inside each range partition plus the maxima of earlier partitions
    (a table with one row per partition)."""
    staged = (df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id()))
    checkpoint_dir(df.sparkSession)
    cached = staged.persist(StorageLevel.MEMORY_AND_DISK)
    staged = cached.checkpoint(eager=True)
    cached.unpersist()
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    maxima = staged.groupBy(_PART).agg(F.max(value).alias("_pmax"))
    earlier = maxima.select(
        _PART, F.max("_pmax").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    local = staged.withColumn("_local", F.max(value).over(inside))
    out = local.join(F.broadcast(earlier), _PART)
    both = F.when(F.col("_local").isNull(), F.col("_earlier")).when(F.col("_earlier").isNull(), F.col("_local")) \
        .otherwise(F.greatest("_local", "_earlier"))
    return out.withColumn(name, both).drop(_PART, "_local", "_earlier")
