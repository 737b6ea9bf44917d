"""Read and write CSV files that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.sources.sinks import publish_folder

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # An explicit line separator keeps the parser from rewriting carriage returns inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so limit each file to a size that a single task can handle.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, encoding null as an empty field and the empty string as ``""``."""
    publish_folder(df, folder, format="csv", maxRecordsPerFile=ROWS_PER_FILE, **DIALECT)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, failing on a malformed record or a header that doesn't match the schema."""
    # Spark reads any value equal to nullValue as null, and nullValue defaults to the empty string.
    # A random sentinel that appears in no file ensures that only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(**DIALECT, nullValue=uuid4().hex)
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
