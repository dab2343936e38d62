"""Helpers for the document schema all operators expect: ``doc_id`` and ``text``, which may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.inputs import input_path

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitize_text` result, avoiding name collisions with operator columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def wrap_in_struct(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add working columns without collisions. Undo with ``select("row.*")``."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split excluded from all training. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))
