"""Read source extracts as file streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.catalog import Sources, resolve_source, read_source
from docketry.sources.locations import (
    count_input_files,
    is_folder,
    list_partition_values,
    parse_table_name,
)
from docketry.sources.schemas import declared_schema
from docketry.sources.sinks import publish_folder

# Each replayed batch is split into one file per core, or fewer if the files would fall below this row count.
MIN_ROWS_PER_FILE = 20_000


def read_folder_stream(
    spark: SparkSession, folder: str, source: str, files_per_batch: int, **options
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the source's declared schema."""
    reader = spark.readStream.schema(declared_schema(source))
    return reader.load(folder, "parquet", maxFilesPerTrigger=files_per_batch, **options)


def _copy_new_rows(df: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Append new rows to the copy in ``folder``, in files sized for ``num_batches`` batches, and return the copy."""
    spark = df.sparkSession
    reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
    num_copies = len(list_partition_values(spark, folder, "copy"))
    if num_copies:
        if not reader.parquet(folder).exceptAll(df).isEmpty():
            raise ValueError(
                f"rows replayed from {folder} have left the source; start again with a new output"
            )
        df = df.exceptAll(reader.parquet(folder))
    rows_per_batch = math.ceil(df.count() / num_batches)
    if rows_per_batch or not num_copies:
        files_per_batch = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                rows_per_batch // MIN_ROWS_PER_FILE,
            ),
        )
        publish_folder(
            df,
            f"{folder}/copy={num_copies}",
            maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch),
        )
    return reader.parquet(folder)


def _compute_files_per_batch(num_files: int, num_batches: int) -> int:
    """Return a batch size that yields ``num_batches`` batches, or a few more if no size yields exactly that many."""
    batch_size = math.ceil(num_files / num_batches)
    return max(
        1, batch_size if (num_batches - 1) * batch_size < num_files else batch_size - 1
    )


def read_source_stream(
    spark: SparkSession,
    sources: Sources,
    name: str,
    num_batches: int,
    replay_folder: str,
) -> DataFrame:
    """Read an extract as a stream, splitting its existing files into about ``num_batches`` micro-batches.

    Folders and managed or external tables are streamed in place. A single file, view or DataFrame cannot be, so it
    is replayed from a copy under ``replay_folder``. Later calls append new source rows to that copy and fail if
    previously copied rows were updated or deleted, since a stream cannot retract them.
    """
    df = read_source(spark, sources, name)
    location = resolve_source(sources, name)
    if isinstance(location, str):
        table = parse_table_name(location)
        batch_size = _compute_files_per_batch(count_input_files(df), num_batches)
        if table and spark.catalog.getTable(table).tableType in ("MANAGED", "EXTERNAL"):
            return (
                spark.readStream.option("maxFilesPerTrigger", batch_size)
                .table(table)
                .select(*df.columns)
            )
        if not table and is_folder(spark, location):
            return read_folder_stream(spark, location, name, batch_size)
    replay_df = _copy_new_rows(df, f"{replay_folder}/{name}", num_batches)
    batch_size = _compute_files_per_batch(count_input_files(replay_df), num_batches)
    return read_folder_stream(
        spark, f"{replay_folder}/{name}", name, batch_size, recursiveFileLookup=True
    )
