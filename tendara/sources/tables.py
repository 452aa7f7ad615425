"""Typed scan of the marketplace tables.

Each table is read with its declared schema. The file's own schema (its
footer, not its data) is checked first, so a missing column or a column of
another type fails the job before any row is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendara.functions.body import BODY, parse_body
from tendara.session import apply_job_settings, checkpoint_dir
from tendara.sources.change_log import first_received, read_requests, requests_of, write_requests
from tendara.sources.schemas import TABLE_DDL, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def declared_schema(spark: SparkSession, table: str) -> T.StructType:
    """StructType of a marketplace table from its DDL."""
    return ddl_struct(spark, TABLE_DDL[table])


def ddl_struct(spark: SparkSession, ddl: str) -> T.StructType:
    """StructType of a DDL column list."""
    return spark.createDataFrame([], ddl).schema


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table with its declared schema, failing on a mismatch."""
    expected = declared_schema(spark, table)
    path = table_path(root, table)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"{table}.{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{table}.{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return spark.read.schema(expected).parquet(path)


class Tables:
    """Lazy bundle of the marketplace tables under one folder.

    A table is scanned only when a job touches it, and each job then selects
    only the columns it needs, so the scan reads just those columns.
    """

    def __init__(self, spark: SparkSession, root: str, request_store: str | None = None):
        """`request_store` names the `store` folder of an earlier ingest
        (`write_ingested`); jobs then read requests from it by kind instead of
        de-duplicating the raw log themselves."""
        self.spark = spark
        self.root = root
        apply_job_settings(spark)
        self._frames: dict[str, DataFrame] = {}
        self._requests: DataFrame | None = read_requests(spark, request_store) if request_store else None
        self.batch_owners: DataFrame | None = None
        self._shared: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for new DataFrames."""
        other = Tables(self.spark, self.root)
        other._frames = {**self._frames, **frames}
        other._requests = None if "change_requests" in frames else self._requests
        other.batch_owners = self.batch_owners
        other._shared = {} if frames else self._shared
        return other

    def with_requests(self, requests: DataFrame) -> "Tables":
        """A bundle with these requests instead of the log's; each request must be one row."""
        other = self.replace(change_requests=requests)
        other._requests = requests
        return other

    def with_shared(self, **frames: DataFrame) -> "Tables":
        """A bundle with intermediate results that several plans use, each computed once and
        checkpointed to the session's checkpoint folder. They hold for these tables only."""
        checkpoint_dir(self.spark)
        other = self.replace()
        other._shared = {**self._shared, **{name: df.checkpoint() for name, df in frames.items()}}
        return other

    def shared(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The shared result `name` if there is one, else a plan for it."""
        return self._shared[name] if name in self._shared else make()

    def with_batch_owners(self, owners: DataFrame) -> "Tables":
        """A bundle where companies (and their profiles) created by requests of the
        same batch count as owned from their creating request on. `owners`:
        actor_user_id, company_id, profile_id, _since (struct of ts, request_id)."""
        other = self.replace()
        other.batch_owners = owners
        return other

    @property
    def has_request_store(self) -> bool:
        """Requests come from an ingested, kind-partitioned store."""
        return self._requests is not None

    def with_request_store(self) -> "Tables":
        """This bundle if it already has a request store, else an ingested one."""
        return self if self.has_request_store else self.ingested()

    def first_requests(self) -> DataFrame:
        """One row per request: its first received row (from the ingested store if any)."""
        if self._requests is not None:
            return self._requests
        return first_received(self.change_requests)

    def requests(self, kind: str) -> DataFrame:
        """Distinct requests of one kind with the parsed body `v`."""
        if self._requests is not None:
            return self._requests.filter(F.col("kind") == kind).withColumn(BODY, parse_body("body"))
        return requests_of(self.change_requests, kind)

    def ingested(self, path: str | None = None) -> "Tables":
        """A bundle whose requests come from the log de-duplicated once and written
        partitioned by kind (under `path`, or a new folder in the session's
        checkpoint folder). Jobs touching many kinds then read only the
        partitions they need instead of de-duplicating the log per kind."""
        if path is None:
            path = f"{checkpoint_dir(self.spark).rstrip('/')}/requests-{uuid.uuid4().hex[:12]}"
        write_requests(self.change_requests, path)
        other = self.replace()
        other._requests = read_requests(self.spark, path)
        return other


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every marketplace table, each read with its declared schema.

    One row per table (table_name, row_count); repeated rows count. The counts
    are per-file aggregates answered from Parquet metadata where possible.
    """
    parts = [read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB): stored row count of every table.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES)
