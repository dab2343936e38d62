"""CSV batch ingestion into typed raw tables, a per-file audit log and a list of rejected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.joins import salted_join
from tiffin.operators.rows import union_by_name
from tiffin.schemas import RAW_TABLES
from tiffin.session import session_settings
from tiffin.sources.csv_fields import judge_records
from tiffin.sources.csv_records import WHOLE_FILE_BYTES, read_records
from tiffin.sources.scratch import materialize

# Errors that make an entire file unreadable, most severe first.
FILE_ERRORS = ("unknown_table", "bad_encoding", "bad_quoting", "bad_header")

# The columns that identify a loaded record's source file.
LINEAGE_COLUMNS = ("file_path", "file_id")

# Generated as a single method, the record validation code exceeds the JVM's JIT size limit and would run interpreted.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class CsvBatch:
    """A batch of CSV files, read and validated once at construction."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        inline_files_df: DataFrame | None = None,
    ):
        with session_settings(spark, _CODEGEN_SETTINGS):
            validated_df = judge_records(
                read_records(spark, paths, whole_file_bytes, inline_files_df)
            )
            self._records = materialize(validated_df, folders_by="table_no")
        reason = F.col("reason")
        severity_rank = F.nullif(
            F.array_position(F.lit(list(FILE_ERRORS)), reason), F.lit(0)
        )
        self._files = materialize(
            self._records.groupBy("file_path", "file_id", "target_table").agg(
                F.max("record_no").alias("records"),
                F.count(reason).alias("faults"),
                F.min(
                    F.when(
                        severity_rank.isNotNull(),
                        F.struct(severity_rank, "record_no", reason, "text"),
                    )
                ).alias("file_fault"),
                F.min_by(reason, F.when(reason.isNotNull(), F.col("record_no"))).alias(
                    "first_reason"
                ),
            )
        )

    def ledger(self) -> DataFrame:
        """Return one audit row per file, with its status (``loaded``, or ``refused`` on any error) and the reason."""
        return self._files.selectExpr(
            "file_path",
            "file_id",
            "target_table",
            "IF(faults = 0, 'loaded', 'refused') AS status",
            "coalesce(file_fault.reason, first_reason) AS reason",
            "records",
        )

    def of_sound_files(self, table: str) -> DataFrame:
        """Return the table's typed records, with lineage columns, from files that have no errors."""
        return self._typed(table, self._records_except("faults > 0"))

    def of_readable_files(self, table: str) -> DataFrame:
        """Like :meth:`of_sound_files`, but also include valid records from files with only record-level errors."""
        return self._typed(table, self._records_except("file_fault IS NOT NULL"))

    def rejections(self) -> DataFrame:
        """Return the unreadable files (as record 0) and invalid records that :meth:`of_readable_files` excludes.

        ``text`` is the invalid record or, for a file-level error, the first record with that error.
        """
        file_columns = ["file_path", "file_id", "target_table"]
        invalid_records_df = self._records_except("file_fault IS NOT NULL").filter(
            "reason IS NOT NULL"
        )
        unreadable_files_df = self._files.filter("file_fault IS NOT NULL")
        return union_by_name(
            [
                invalid_records_df.select(
                    *file_columns,
                    "record_no",
                    "reason",
                    "column_name",
                    "bad_value",
                    "text",
                ),
                unreadable_files_df.selectExpr(
                    *file_columns,
                    "0L AS record_no",
                    "file_fault.reason",
                    "file_fault.text",
                ),
            ]
        )

    def _records_except(self, file_condition: str) -> DataFrame:
        excluded_files_df = self._files.filter(file_condition).select("file_path")
        return salted_join(self._records, excluded_files_df, "file_path", "left_anti")

    @staticmethod
    def _typed(table: str, records_df: DataFrame) -> DataFrame:
        valid_df = records_df.filter(
            f"table_no = {list(RAW_TABLES).index(table)} AND record_no > 0 AND reason IS NULL"
        )
        return valid_df.select(*LINEAGE_COLUMNS, *RAW_TABLES[table].names)
