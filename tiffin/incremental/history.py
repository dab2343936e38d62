"""SCD Type 2 customer history and point-in-time joins from orders to customer versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import salted_join
from tiffin.operators.ranking import with_running_total
from tiffin.operators.rows import first_per_key, ascending_nulls_last, union_by_name
from tiffin.operators.sequences import as_of_join, with_previous
from tiffin.operators.sizes import materialize_if_large
from tiffin.operators.slices import SLICE_COLUMN, slice_hot_keys
from tiffin.schemas import CUSTOMERS
from tiffin.sources.scratch import materialize

_KEY, *_ATTRIBUTES = CUSTOMERS.names


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per version, valid from ``valid_from`` (null for the master row) until ``valid_to`` (null if open).

    Updates to a customer at the same timestamp are deduplicated by keeping the highest ``update_id``. No-op updates
    create no version, and a gap between two versions means that the account was closed.
    """
    changes = materialize(_detect_state_changes(customers, updates))
    intervals = with_previous(
        changes, [_KEY], [F.desc("valid_from")], "valid_from", "valid_to"
    )
    versions = slice_hot_keys(
        materialize_if_large(intervals.filter("state IS NOT NULL")),
        [_KEY],
        ["valid_from"],
    )
    return with_running_total(
        versions, [_KEY], ["valid_from"], F.col(SLICE_COLUMN), F.lit(1), "number"
    ).selectExpr(
        _KEY,
        "int(number) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def with_customer_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order to its customer's version number and city at order time, plus the customer's current city."""
    versions = materialize(
        versions.select(
            _KEY, "version_no", "city", "valid_from", "valid_to", "is_current"
        )
    )
    # Null-version rows mark each version's end and the time before the first version.
    # A version that starts at the same timestamp takes precedence.
    events = union_by_name(
        [
            versions.selectExpr(
                _KEY, "valid_from AS since", "version_no", "city AS home_city"
            ),
            versions.filter("NOT is_current").selectExpr(_KEY, "valid_to AS since"),
            versions.filter("version_no = 1 AND valid_from IS NOT NULL").select(_KEY),
        ]
    )
    current = versions.filter("is_current").selectExpr(
        _KEY, "city AS current_home_city"
    )
    timeline = salted_join(
        first_per_key(events, [_KEY, "since"], ascending_nulls_last(["version_no"])),
        current,
        _KEY,
    )
    projected_orders = orders.select("order_id", "order_datetime", _KEY, "grand_total")
    return as_of_join(
        projected_orders, materialize(timeline), _KEY, "order_datetime", "since"
    )


def _detect_state_changes(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the events that change a customer's ``state``. A null state means that the account is closed."""
    state = F.struct(*_ATTRIBUTES)
    snapshot = first_per_key(
        customers.dropna(subset=_KEY), [_KEY], ascending_nulls_last(_ATTRIBUTES)
    )
    deduplicated_updates = first_per_key(
        updates, [_KEY, "changed_at"], [F.desc("update_id")]
    )
    state_or_null = F.when(~F.col("is_deleted"), state)
    events = union_by_name(
        [
            deduplicated_updates.select(
                _KEY,
                F.col("changed_at").alias("valid_from"),
                state_or_null.alias("state"),
            ),
            snapshot.select(_KEY, state.alias("state")),
        ]
    )
    transitions = with_previous(
        materialize_if_large(events), [_KEY], ["valid_from"], "state", "state_before"
    )
    return transitions.filter("state IS DISTINCT FROM state_before").drop(
        "state_before"
    )
