"""Child rows folded into sorted arrays of structs, aggregated before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(children: DataFrame, key: str, fields: dict[str, Column | str], alias: str,
         distinct: bool = True) -> DataFrame:
    """One row per `key` with `alias`: its children's structs, sorted by field order.

    Structs sort field by field with nulls first and false before true.
    `distinct` drops repeated structs; otherwise each child keeps its entry.
    """
    parts = [(c if isinstance(c, Column) else F.col(c)).alias(n) for n, c in fields.items()]
    collect = F.collect_set if distinct else F.collect_list
    return (children.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.sort_array(collect(F.struct(*parts))).alias(alias)))


def empty_if_null(name: str) -> Column:
    """An array column that is [] rather than NULL after a left join."""
    return F.coalesce(F.col(name), F.expr(f"slice({name}, 1, 0)"), F.array()).alias(name)


def restrict(df: DataFrame, keys: DataFrame | None, column: str) -> DataFrame:
    """Rows of `df` whose `column` is among `keys` (its first column), or all rows
    when `keys` is None: a semi-join, so a lookup of some keys is the same plan
    as the report over all keys, filtered early."""
    if keys is None:
        return df
    wanted = keys.select(F.col(keys.columns[0]).alias(column)).filter(F.col(column).isNotNull())
    return df.join(wanted, column, "left_semi")
