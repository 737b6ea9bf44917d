"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.locations import OwnFolder

# Optional fallback that an application can set for local sessions with no checkpoint folder configured.
LOCAL_SESSION_FOLDER: str | None = None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir`` or, where that is unset, one in a warehouse that all executors reach."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    is_local = spark.sparkContext.master.startswith("local")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "")
    if is_local and LOCAL_SESSION_FOLDER:
        return LOCAL_SESSION_FOLDER
    if is_local or urlsplit(warehouse).scheme not in ("", "file"):
        return f"{warehouse.rstrip('/')}/docketry-scratch"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> str:
    return OwnFolder(spark, shared, "docketry").remove_at_exit().path


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder that is deleted when the ``with`` block exits, for long-running jobs such as streams."""
    with OwnFolder(
        spark, _get_session_folder(spark, get_shared_folder(spark)), "step"
    ) as folder:
        yield folder


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table, or to a new table under the folder ``within``, and read it back.

    This truncates the lineage. Unlike a checkpoint, the table also supports column pruning and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    folder = f"{within}/{uuid4().hex}" if within else new_scratch_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def make_iterative_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for loops that deletes each iteration's table once the next is written."""
    cleanup_stack = ExitStack()

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = OwnFolder(
            spark, _get_session_folder(spark, get_shared_folder(spark)), "pass"
        )
        with cleanup_stack.pop_all():
            return materialize(rows, within=cleanup_stack.enter_context(folder))

    return materialize_iteration
