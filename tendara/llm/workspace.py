"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.session import checkpoint_dir


# Rows of a few numbers each: some tens of MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(saved: DataFrame) -> DataFrame:
    """A saved table of narrow rows, marked for broadcast if it has few enough; a larger one is shuffled."""
    return F.broadcast(saved) if saved.count() <= MAX_BROADCAST_ROWS else saved


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


class Workspace:
    """A fresh folder for the intermediate tables of one run.

    A table that is written and read again has no lineage to recompute when an executor is
    lost, and every later step reads the same rows. Used as a context manager, the folder's
    tables go when the run ends; results that outlive it are saved with ``keep=True``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, keep: bool = False, file_rows: int = 0) -> DataFrame:
        """``df``, written and read again; ``file_rows`` bounds the rows of a file (0: any number).

        Files are written and read thousands of rows at a time, which is too much for rows of several MB.
        """
        path = self.path(name)
        df.write.option("maxRecordsPerFile", file_rows).parquet(path)
        if not keep:
            self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing will read again."""
        for path in [self.path(name) for name in names]:
            if path in self._made:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                self._made.remove(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc) -> None:
        self.drop(*(path.removeprefix(f"{self.root}/") for path in self._made))
