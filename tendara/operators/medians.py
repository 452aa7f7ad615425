"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.operators.ranking import number_rows


def median_per_group(df: DataFrame, within: list[str], value: str, tie: str, name: str) -> DataFrame:
    """`within` and `name`: the middle `value` of each group, or the mean of its two middle ones.

    All rows are numbered in one order by group and value, so a large group spreads over many
    tasks; `tie` is a unique column that also spreads equal values. The one or two numbers in the
    middle of each group are then looked up. Null values don't count, and groups without others
    are missing.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*within, F.col(value).cast("double").alias("_value"), tie)
    order = [F.col(c).asc_nulls_first() for c in (*within, "_value", tie)]
    ranked = number_rows(rows, order, name="_rank")
    ends = ranked.groupBy(*within).agg(F.min("_rank").cast("long").alias("_first"), F.max("_rank").alias("_last"))
    total = F.col("_first") + F.col("_last")
    middle = ends.select(*within, F.explode(F.array_distinct(F.array(F.floor(total / 2), F.ceil(total / 2)))).alias("_rank"))
    return middle.join(ranked.select("_rank", "_value"), "_rank").groupBy(*within).agg(F.avg("_value").alias(name))
