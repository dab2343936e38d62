"""Audits of raw order cleaning: rule violations, rejected records and reconciliation of amounts across layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import money_sum, zero_if_null, safe_divide
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import explode_records, union_by_name
from tiffin.plans import silver
from tiffin.schemas import FOREIGN_KEYS, MONEY_TOTAL, ORDERS
from tiffin.settings import UNKNOWN_CITY, CleaningRules
from tiffin.sources.scratch import materialize


def count_rule_violations(raw_orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count the raw rows that violate each cleaning rule. Rules are independent, so a row may violate several."""
    cleaned = silver.cleaning_expressions(rules.cities)

    def needs_cleaning(column: str) -> Column:
        return ~cleaned[column].eqNullSafe(F.col(column))

    violations = {
        **silver.faults(rules.as_of),
        "blank_key": F.lit("").isin(*map(F.trim, FOREIGN_KEYS)),
        "invalid_city": cleaned["city"] == UNKNOWN_CITY,
        "bad_item_count": needs_cleaning("item_count"),
        "bad_order_total": needs_cleaning("order_total"),
        "bad_delivery_fee": needs_cleaning("delivery_fee"),
        "bad_rating": F.isnotnull("customer_rating")
        & cleaned["customer_rating"].isNull(),
    }
    checked_rows = F.count("*").alias("checked_rows")
    row_violations = raw_orders.agg(
        checked_rows,
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items()),
    ).select(
        explode_records(
            {"rule": rule, "violations": F.col(rule)} for rule in violations
        ),
        "checked_rows",
    )
    # Count duplicates separately so that only the ids are shuffled. The struct makes null count as an id.
    duplicate_count = F.count("*") - F.count_distinct(F.struct("order_id"))
    duplicate_violations = raw_orders.agg(
        F.lit("duplicate_order").alias("rule"),
        duplicate_count.alias("violations"),
        checked_rows,
    )
    return union_by_name([row_violations, duplicate_violations]).withColumn(
        "violation_share", safe_divide(F.col("violations"), F.col("checked_rows"))
    )


def find_rejected_records(raw_orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows dropped by cleaning, with their raw values and a ``reason``: a validation error or ``superseded``.

    Only rows with duplicate ids can be superseded. This small subset is given row ids and materialized to distinguish
    exact duplicates, then anti-joined with the retained rows. No step ranks all versions of an id in one task.
    """
    validated = raw_orders.withColumn(
        "reason", silver.first_validation_error(rules.as_of)
    )
    valid = validated.filter("reason IS NULL").drop("reason")
    duplicate_ids = materialize(
        valid.groupBy("order_id").count().filter("count > 1").drop("count")
    )
    duplicates = salted_join(
        valid, duplicate_ids, "order_id", "left_semi", null_safe=True
    )
    numbered = materialize(
        duplicates.withColumn("row_no", F.monotonically_increasing_id())
    )
    # Use raw values to break ties between versions that are equal after cleaning, so rejection is deterministic.
    versions = numbered.withColumn("raw", F.struct(*ORDERS.names)).withColumns(
        silver.cleaning_expressions(rules.cities)
    )
    retained_rows = silver.deduplicate_orders(
        versions, F.col("raw"), F.col("row_no")
    ).select("row_no")
    superseded = (
        numbered.join(retained_rows, "row_no", "left_anti")
        .drop("row_no")
        .withColumn("reason", F.lit("superseded"))
    )
    return union_by_name([validated.filter("reason IS NOT NULL"), superseded])


def reconcile_layers(
    raw_orders: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    rules: CleaningRules,
) -> DataFrame:
    """Reconcile row counts and amounts from the raw orders to the fact table, and from there to two dimensions.

    ``raw - invalid + repaired - superseded = fact``, and each dimension's total is ``fact - unmatched + recounted``:
    orders without a master row are excluded, and duplicate master rows cause orders to be counted more than once.
    """
    fact = materialize(
        silver.clean_orders(raw_orders, rules).select(
            "customer_id", "restaurant_id", "grand_total"
        )
    )
    reconciliations = [
        _reconcile_raw_to_fact(raw_orders, fact, rules),
        _reconcile_fact_to_dimension(fact, customers, "customer"),
        _reconcile_fact_to_dimension(fact, restaurants, "restaurant"),
    ]
    return union_by_name(reconciliations).withColumn(
        "amount", F.col("amount").cast(MONEY_TOTAL)
    )


def _reconcile_raw_to_fact(
    raw_orders: DataFrame, fact: DataFrame, rules: CleaningRules
) -> DataFrame:
    cleaned = silver.cleaning_expressions(rules.cities)
    raw_amount = zero_if_null("order_total") + zero_if_null("delivery_fee")
    clean_amount = cleaned["order_total"] + cleaned["delivery_fee"]
    is_valid = silver.first_validation_error(rules.as_of).isNull()

    def aggregate_if(condition: Column, amount: Column) -> Column:
        return F.struct(
            F.count_if(condition).alias("orders"),
            money_sum(F.when(condition, amount)).alias("amount"),
        )

    totals = raw_orders.agg(
        aggregate_if(F.lit(True), raw_amount).alias("raw"),
        aggregate_if(~is_valid, raw_amount).alias("invalid"),
        aggregate_if(
            is_valid & (clean_amount > raw_amount), clean_amount - raw_amount
        ).alias("repaired"),
        aggregate_if(is_valid, clean_amount).alias("valid"),
    ).withColumn(
        "fact", fact.agg(aggregate_if(F.lit(True), F.col("grand_total"))).scalar()
    )
    superseded = F.expr(
        "struct(valid.orders - fact.orders AS orders, valid.amount - fact.amount AS amount)"
    )
    return _to_ledger_rows(
        totals.withColumn("superseded", superseded),
        ["raw", "invalid", "repaired", "superseded", "fact"],
    )


def _reconcile_fact_to_dimension(
    fact: DataFrame, master: DataFrame, role: str
) -> DataFrame:
    key = f"{role}_id"
    totals_per_id = fact.groupBy(key).agg(
        F.count("*").alias("orders"), F.sum("grand_total").alias("amount")
    )
    master_row_count = zero_if_null("count")
    weights = {
        f"{role}_unmatched": (master_row_count == 0).cast("int"),
        f"{role}_recounted": F.greatest(master_row_count - 1, F.lit(0)),
        f"dim_{role}": master_row_count,
    }
    agg_exprs = [
        F.struct(
            zero_if_null(F.sum(weight * F.col("orders"))).alias("orders"),
            money_sum(weight * F.col("amount")).alias("amount"),
        ).alias(name)
        for name, weight in weights.items()
    ]
    return _to_ledger_rows(
        totals_per_id.join(master.groupBy(key).count(), key, "left").agg(*agg_exprs),
        list(weights),
    )


def _to_ledger_rows(totals: DataFrame, line_names: list[str]) -> DataFrame:
    lines = (
        {
            "line": name,
            "orders": F.col(f"{name}.orders"),
            "amount": F.col(f"{name}.amount"),
        }
        for name in line_names
    )
    return totals.select(explode_records(lines))
