"""Location parsing and Hadoop file system helpers used by the writers."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

TABLE_PREFIX = "table:"


def parse_table_name(location: str) -> str | None:
    """Return the catalog identifier from a ``table:`` location, or None for a path."""
    return (
        location.removeprefix(TABLE_PREFIX)
        if location.startswith(TABLE_PREFIX)
        else None
    )


def child_location(location: str | None, name: str) -> str | None:
    """Return the location of table or subfolder ``name`` under ``location``, or None if ``location`` is None."""
    if location is None:
        return None
    return (
        f"{location}.{name}"
        if parse_table_name(location)
        else f"{location.rstrip('/')}/{name}"
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    if parse_table_name(path):
        raise ValueError(f"a folder is needed here, not {path}")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``, avoiding the Py4J call per file that ``DataFrame.inputFiles`` makes."""
    return len(df._jdf.inputFiles())


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partitions in ``folder``, or an empty list if it does not exist."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_folder(spark, folder)
        if name.startswith(f"{column}=")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


class OwnFolder:
    """A uniquely named temporary folder created by this process. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._resolved = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._resolved)

    def remove_at_exit(self) -> "OwnFolder":
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._resolved)
        return self

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.delete(self._resolved, True)
