"""Helpers for building small inputs and comparing results."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from docketry.plain_sql import plain_sql
from docketry.sources.schemas import SCHEMAS, declared_schema

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
    "MAP(VARCHAR, BIGINT)": "map<string,bigint>",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema)), parsed_schema
    )


def source(spark: SparkSession, name: str, *rows: Mapping, **defaults) -> DataFrame:
    """Build an extract from partial rows. IDs start at 1, timestamps may be strings, and missing fields are null."""
    schema = declared_schema(name)

    def fill_defaults(row_id: int, row: Mapping) -> Iterator:
        values = {"id": row_id, **defaults, **row}
        assert set(values) - {"id"} <= set(schema.names)
        for field in schema:
            value = values.get(field.name)
            yield (
                at(value)
                if field.dataType == TimestampNTZType() and isinstance(value, str)
                else value
            )

    return make_df(
        spark,
        SCHEMAS[name],
        (tuple(fill_defaults(row_id, row)) for row_id, row in enumerate(rows, 1)),
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each extract in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return tuple(value) if isinstance(value, list) else value


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(map(_to_hashable, row))
        for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared approximately."""
    actual, expected = collect_row_counts(df), Counter(
        tuple(map(_to_hashable, row)) for row in expected
    )

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    unexpected = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    rows_match = unexpected == [with_float_tolerance(row) for row in missing]
    assert (
        rows_match
    ), f"{len(unexpected)} surplus rows {unexpected[:3]}, {len(missing)} lacking rows {missing[:3]}"


def assert_matches_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the job's reference SQL run on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(plain_sql(job_name))
        assert df.dtypes == list(
            zip(expected.columns, (SPARK_TYPES[str(dtype)] for dtype in expected.types))
        )
        assert_rows_equal(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.withColumn("_partition", spark_partition_id())
        .toArrow()["_partition"]
        .to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(module, function: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch a module's function to raise ``Stopped`` instead of running if ``when(*args)`` is true."""
    original = getattr(module, function)

    def wrapper(*args):
        if when(*args):
            raise Stopped
        return original(*args)

    with patch.object(module, function, wrapper):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, losses: int = 5) -> Iterator[None]:
    """Simulate node failure by unregistering all shuffle output once per second, up to ``losses`` times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(losses):
            if not stop_event.wait(1):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
