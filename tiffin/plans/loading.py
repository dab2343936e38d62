"""CSV import and export jobs for the raw layer."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tiffin.operators.rows import union_with_label
from tiffin.plans.bronze import store_raw_tables
from tiffin.plans.refresh import refresh
from tiffin.quality.assertions import run_warehouse_tests
from tiffin.schemas import RAW_TABLES
from tiffin.session import map_concurrently
from tiffin.settings import CleaningRules
from tiffin.sources.csv_export import export_csv
from tiffin.sources.csv_import import LINEAGE_COLUMNS, CsvBatch
from tiffin.sources.scratch import scratch_scope
from tiffin.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_csv(
    warehouse: Warehouse, input_dir: str, keep_lineage: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the four raw tables from the valid CSV files in ``input_dir`` and return the stored tables.

    A file with any error is rejected entirely. ``raw.csv_files`` lists every file with its load status.
    """
    with scratch_scope():
        batch = CsvBatch(warehouse.spark, [input_dir])
        tables = {name: batch.of_sound_files(name) for name in RAW_TABLES}
        if not keep_lineage:
            tables = {name: df.drop(*LINEAGE_COLUMNS) for name, df in tables.items()}
        stored = store_raw_tables(warehouse, {**tables, "csv_files": batch.ledger()})
    rejected_count = stored.pop("csv_files").filter("status = 'refused'").count()
    if rejected_count:
        logger.warning(
            "Refused %d CSV files; %s lists them",
            rejected_count,
            warehouse.catalog_name("raw", "csv_files"),
        )
    return stored


def load_csv_permissive(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Overwrite the four raw tables with the valid records in ``input_dir``; quarantine and return the rejects."""
    with scratch_scope():
        batch = CsvBatch(warehouse.spark, [input_dir])
        store_raw_tables(
            warehouse,
            {
                name: batch.of_readable_files(name).drop(*LINEAGE_COLUMNS)
                for name in RAW_TABLES
            },
        )
        return warehouse.table("quarantine", "csv_records").replace(batch.rejections())


def build_from_folder(
    warehouse: Warehouse, input_dir: str, rules: CleaningRules
) -> DataFrame:
    """Load CSV files, rebuild and test the warehouse, and return the stored test results. Failed tests don't raise."""
    load_csv(warehouse, input_dir)
    refresh(warehouse, rules)
    return run_warehouse_tests(warehouse)


def export_tables(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Export each table as CSV to ``<output_dir>/<name>`` and return the rows read back, with ``source_table``."""
    spark = next(iter(tables.values())).sparkSession
    exported = map_concurrently(
        spark, lambda name: export_csv(tables[name], output_dir, name), tables
    )
    return union_with_label(dict(zip(tables, exported)), "source_table")
