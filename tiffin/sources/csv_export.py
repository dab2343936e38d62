"""CSV export that round-trips losslessly, except that empty strings are read back as null."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.sources.files import Folder

# Spark options for RFC 4180. The defaults would trim values, escape with backslashes and drop microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Most readers can't split a multiline CSV file, so files are kept small.
RECORDS_PER_FILE = 100_000

_MARKER_FILE = "_EXPORTED"
_EXPORT_FILE_PATTERN = re.compile(rf"{_MARKER_FILE}|_SUCCESS|part-.*\.csv")


def export_csv(table: DataFrame, parent_dir: str, name: str) -> DataFrame:
    """Write ``table`` as CSV files with headers to ``<parent_dir>/<name>`` and return a DataFrame that reads them.

    Overwrites a previous export. If the directory contains anything else, raises ``FileExistsError`` without
    modifying it.
    """
    spark = table.sparkSession
    folder = Folder(spark, f"{parent_dir}/{name}")
    existing_files = folder.names()
    if existing_files and not (
        _MARKER_FILE in existing_files
        and all(map(_EXPORT_FILE_PATTERN.fullmatch, existing_files))
    ):
        raise FileExistsError(f"{folder.path} holds files that no export wrote")
    writer = table.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(folder.path, mode="overwrite" if existing_files else "append")
    folder.create(_MARKER_FILE, "")
    return read_exported(spark, folder.path, table.schema)


def read_exported(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_csv`. For files from other sources, use the strict loader."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
