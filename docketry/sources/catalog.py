"""Resolve source extracts and read them with their declared schemas."""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.sources.locations import child_location, parse_table_name
from docketry.sources.schemas import check_schema, declared_schema

# A folder of ``<name>.parquet`` extracts, ``table:<database>``, or a mapping of names to locations or DataFrames.
Sources = str | os.PathLike | Mapping[str, str | DataFrame]


def resolve_source(sources: Sources, name: str) -> str | DataFrame:
    """Return the location or DataFrame for the extract ``name``."""
    if isinstance(sources, Mapping):
        return sources[name]
    location = os.fspath(sources)
    return child_location(
        location, name if parse_table_name(location) else f"{name}.parquet"
    )


def read_source(spark: SparkSession, sources: Sources, name: str) -> DataFrame:
    """Read an extract, validate its schema and select the declared columns.

    The schema is validated rather than passed to the reader, because Parquet would fill a missing column with
    nulls and silently produce incorrect reports.
    """
    source = resolve_source(sources, name)
    if isinstance(source, DataFrame):
        df = source
    elif table := parse_table_name(source):
        df = spark.table(table)
    else:
        df = spark.read.parquet(source)
    check_schema(name, df.schema)
    return df.selectExpr(*declared_schema(name).names)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files from ``folders``, or return an empty DataFrame if no folders are given."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in schema)
        )
        .limit(0)
    )
