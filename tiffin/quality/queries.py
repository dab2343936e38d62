"""Named data-quality queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.rows import union_with_label
from tiffin.plans.dimensions import DIMENSIONS, build_dimensions
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.refresh import FACT_TABLE
from tiffin.plans.silver import (
    clean_history,
    clean_orders,
    read_clean_orders,
    cleaning_expressions,
)
from tiffin.quality import (
    assertions,
    cleaning_audit,
    consistency,
    drift,
    duplicates,
    keys,
    monitoring,
    profile,
)
from tiffin.schemas import FOREIGN_KEYS
from tiffin.settings import FEED_RULES, HISTORY_RULES
from tiffin.sources.inputs import read_input, read_raw_tables
from tiffin.sources.scratch import materialize, scratch_scope
from tiffin.sources.warehouse import Warehouse


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key, referential integrity and value tests on the gold tables.

    Returns one row per table, column and test, including passing tests, with tested and failed row counts. The source
    enforces no constraints, so this is where key violations surface.
    """
    with clean_history(spark, data_dir) as orders_df:
        dimensions = build_dimensions(orders_df, read_raw_tables(spark, data_dir))
        return materialize(
            assertions.check_star_schema(
                {FACT_TABLE: build_delivery_fact(orders_df), **dimensions}
            )
        )


def order_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order rows that violate each cleaning rule.

    Returns one row per rule, with its violation rate. A spike between exports indicates a problem in the ordering
    system.
    """
    return cleaning_audit.count_rule_violations(
        read_input(spark, data_dir, "raw_orders"), HISTORY_RULES
    )


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by cleaning and return them with cleaned IDs and totals.

    ``reason`` is an invalid row's first validation error, or ``superseded`` for a version dropped by deduplication.
    These rows and the silver table together account for every raw row. ``quarantine.orders`` stores their raw values.
    """
    with scratch_scope():
        rejected_df = cleaning_audit.find_rejected_records(
            read_input(spark, data_dir, "raw_orders"), HISTORY_RULES
        )
        quarantined_df = (
            Warehouse(spark).table("quarantine", "orders").replace(rejected_df)
        )
    cleaned_df = quarantined_df.withColumns(cleaning_expressions(HISTORY_RULES.cities))
    return cleaned_df.select(
        "order_id", "order_datetime", *FOREIGN_KEYS, "order_total", "reason"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts across the raw orders, the fact table and the dimension totals.

    Returns one row per reconciliation ``line``; the lines balance exactly. Use it to explain revenue discrepancies
    between dashboards.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    return cleaning_audit.reconcile_layers(
        raw_tables["raw_orders"],
        raw_tables["raw_customers"],
        raw_tables["raw_restaurants"],
        HISTORY_RULES,
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in each raw table, distinguishing exact duplicates from conflicting versions.

    Returns one row per table and ID. Exact duplicates are harmless resends; for the rest, ``conflicting_columns``
    lists the columns that need manual resolution.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    return union_with_label(
        {name: keys.find_duplicate_ids(df) for name, df in raw_tables.items()},
        "table_name",
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, rider and restaurant IDs that are referenced by orders but missing from the master tables.

    Returns one row per ``role`` and ID, with its orders and revenue. These are included in the fact table but not in
    any dimension.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    master_tables = {
        dimension.role: raw_tables[dimension.master_table]
        for dimension in DIMENSIONS.values()
    }
    return keys.find_orphan_ids(read_clean_orders(spark, data_dir), master_tables)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: IDs that account for at least 0.5% of the raw orders.

    Returns one row per ID column and value. These are the placeholder IDs and restaurant chains that distort metrics
    and skew a naive join.
    """
    return keys.find_hot_ids(
        read_input(spark, data_dir, "raw_orders"), ["order_id", *FOREIGN_KEYS]
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, padding, lengths and ranges of every raw column.

    Returns one row of exact metrics per table and column, as a first check on a new export. Metrics that don't apply
    to a column's type are null.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    return union_with_label(
        {name: profile.profile_columns(df) for name, df in raw_tables.items()},
        "table_name",
    )


def order_master_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose city or cuisine differs from the master data, or that predate the customer's signup.

    Returns one row per order and failed check, with both values. Case and padding are ignored.
    """
    raw_tables = read_raw_tables(spark, data_dir)
    orders_df = read_clean_orders(spark, data_dir)
    return consistency.find_master_mismatches(
        orders_df, raw_tables["raw_customers"], raw_tables["raw_restaurants"]
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders resubmitted under a different ID within two minutes.

    Returns one row per resubmission, paired with the preceding order. Cleaning keeps both, so these are refund
    candidates.
    """
    return duplicates.find_double_submissions(read_clean_orders(spark, data_dir))


def near_duplicate_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants listed twice in the same city under nearly identical names.

    Returns one row per pair of IDs whose names have an edit distance (``edits``) of at most two. Splitting a
    restaurant's orders across listings can lower its tier.
    """
    return duplicates.find_near_duplicate_restaurants(
        read_input(spark, data_dir, "raw_restaurants")
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily order count with a trailing four-week baseline.

    Returns one row per city and day that has a baseline. ``verdict`` is ``high`` or ``low`` beyond three standard
    deviations, which suggests a duplicate load or an outage.
    """
    return monitoring.detect_volume_anomalies(read_clean_orders(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay metrics for the order feed.

    Returns one row per arrival date, with counts of redelivered, early and late records and exact delay percentiles.
    This shows how long late-arriving data keeps changing a day's metrics.
    """
    return monitoring.compute_arrival_delays(read_input(spark, data_dir, "order_feed"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between feed and historical orders in attributes such as city, payment and status.

    Returns one row per attribute, with the value whose share changed most. Run it before a load to catch upstream
    changes that row-level validation can't detect.
    """
    feed_df = clean_orders(read_input(spark, data_dir, "order_feed"), FEED_RULES)
    return drift.compute_distribution_drift(
        build_delivery_fact(read_clean_orders(spark, data_dir)),
        build_delivery_fact(feed_df),
    )
