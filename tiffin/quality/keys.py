"""Key quality checks: duplicate ids, orphaned foreign keys and hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import money_sum
from tiffin.operators.frequent import find_frequent_values
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import concat_matching_names, union_with_label
from tiffin.plans.summaries import unpivot_by_role
from tiffin.sources.scratch import materialize


def find_duplicate_ids(table: DataFrame) -> DataFrame:
    """Find duplicate ids in the first column, treating null as one id, and list the columns with conflicting values.

    The ids are counted first, so that full rows are shuffled only for the few duplicates. Values are wrapped in
    structs to make the comparison null-safe.
    """
    key, *attributes = table.columns
    duplicate_ids = materialize(
        table.groupBy(key).count().filter("count > 1").drop("count")
    )
    versions = (
        salted_join(table, duplicate_ids, key, "left_semi", null_safe=True)
        .groupBy(*table.columns)
        .count()
    )
    conflicts = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in attributes
    }
    return versions.groupBy(F.col(key).alias("id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        concat_matching_names(conflicts).alias("conflicting_columns"),
    )


def find_orphan_ids(orders: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Find ids referenced by orders but missing from their role's master table, with the affected revenue.

    ``has_near_match`` flags ids that differ from a master id only in case or padding, and so are likely typos.
    """
    referenced_ids = (
        unpivot_by_role(orders, list(masters), "grand_total", "order_date")
        .groupBy("role", "id")
        .agg(
            F.count("*").alias("orders"),
            money_sum("grand_total").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    master_ids = union_with_label(
        {
            role: master.selectExpr(f"{role}_id AS id")
            for role, master in masters.items()
        },
        "role",
    )
    normalized_id = F.upper(F.trim("id")).alias("loose_id")
    return (
        referenced_ids.join(master_ids.distinct(), ["role", "id"], "left_anti")
        .select("*", normalized_id)
        .join(
            master_ids.groupBy("role", normalized_id).count(),
            ["role", "loose_id"],
            "left",
        )
        .withColumn("has_near_match", F.isnotnull("count"))
        .drop("loose_id", "count")
    )


def find_hot_ids(
    table: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find non-null values in at least ``min_share`` of a string column's rows, such as placeholder ids and chains.

    A fixed-size frequent-items sketch selects candidates with no false negatives. A second scan counts only those
    candidates, so the full set of ids is never shuffled.
    """
    candidates = find_frequent_values(table, columns, min_share)
    masked = table.select(
        *(
            F.when(F.col(name).isin(*values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates)
        )
    )
    return (
        masked.unpivot([], list(columns), "column_name", "id")
        .dropna()
        .groupBy("column_name", "id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", table.groupBy().count().scalar())
        .filter(f"estimated_rows >= total_rows * {min_share:f}")
    )
