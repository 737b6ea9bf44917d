"""Atomic writes that keep readers from seeing partial output."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.locations import (
    OwnFolder,
    exists,
    move,
    list_partition_values,
    parse_table_name,
)
from docketry.sources.scratch import new_scratch_folder

# Spark and other Hadoop readers skip folders whose name starts with an underscore.
STAGING_FOLDER = "_staging"


@contextmanager
def staged_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder`` on success. ``folder`` must not already exist.

    Like a streaming checkpoint, this requires a file system with atomic folder renames.
    """
    if exists(spark, folder):
        raise FileExistsError(folder)
    with OwnFolder(
        spark, posixpath.dirname(folder.rstrip("/")) or ".", STAGING_FOLDER
    ) as staging_root:
        yield f"{staging_root}/rows"
        move(spark, f"{staging_root}/rows", folder)


def publish_folder(rows: DataFrame, folder: str, **write_options) -> None:
    """Write ``rows`` to a new folder atomically using ``staged_folder``.

    ``write_options`` are passed to ``DataFrameWriter.save``; the format defaults to Parquet.
    """
    with staged_folder(rows.sparkSession, folder) as staging_path:
        rows.write.save(staging_path, **{"format": "parquet", **write_options})


def publish_partitions(
    rows: DataFrame, folder: str, column: str, get_subpath: Callable[[str], str]
) -> None:
    """Publish each partition of ``rows`` to ``folder/<column>=<value>/<get_subpath(value)>`` with an atomic rename.

    Appending in place would be simpler, but after a crash Hadoop commits the failed job's files along with the
    next job's, which would duplicate rows.
    """
    spark = rows.sparkSession
    with OwnFolder(spark, folder, STAGING_FOLDER) as staging_root:
        rows.write.partitionBy(column).parquet(f"{staging_root}/rows")
        for value in sorted(
            list_partition_values(spark, f"{staging_root}/rows", column)
        ):
            move(
                spark,
                f"{staging_root}/rows/{column}={value}",
                f"{folder}/{column}={value}/{get_subpath(value)}",
            )


def write_and_read_back(
    rows: DataFrame, location: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new table or folder and return a DataFrame that reads from it.

    If ``location`` is None, write to a scratch folder that is cleaned up when the application exits.
    """
    spark = rows.sparkSession
    if location is None:
        location = new_scratch_folder(spark)
        rows.write.partitionBy(*partition_by).parquet(location)
    elif table := parse_table_name(location):
        rows.write.saveAsTable(table, partitionBy=list(partition_by) or None)
        return spark.table(table)
    else:
        publish_folder(rows, location, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(location)
