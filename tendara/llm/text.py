"""Word expressions that Spark evaluates in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column, separators: str = WHITE_SPACE_PATTERN) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def white_space_words(text: Column) -> Column:
    """``split_words`` at white space, with no pass over the words to drop empty ones."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, WHITE_SPACE_PATTERN)).otherwise(F.array().cast("array<string>"))
