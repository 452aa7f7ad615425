"""Versions of tables and micro-batch output after writers that stop halfway."""

import tempfile

import pytest
from tendara.streaming.sinks import read_batches, write_batch


def test_half_written_batches_are_written_again(spark):
    folder = tempfile.mkdtemp(prefix="tendara-batches-")
    assert read_batches(spark, folder) is None
    spark.range(6).write.parquet(f"{folder}/data/half")  # what a stopped attempt leaves
    write_batch(spark.range(10), folder, 0)
    write_batch(spark.range(99), folder, 0)
    write_batch(spark.range(5), folder, 1)
    assert read_batches(spark, folder).count() == 15 and read_batches(spark, folder, before=1).count() == 10
