"""Build a small development warehouse, sampling by customer to preserve referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.draws import RandomColumnGenerator
from tiffin.operators.joins import salted_join
from tiffin.plans.bronze import store_raw_tables
from tiffin.plans.dimensions import CUSTOMER, RESTAURANT, RIDER
from tiffin.plans.refresh import SILVER_TABLE, get_model_table
from tiffin.sources.scratch import materialize, scratch_scope
from tiffin.sources.warehouse import Warehouse

# Inverse sampling rates (1 in N customers). VIPs are oversampled because they are rare and matter most.
VIP_WEIGHT = 5
NON_VIP_WEIGHT = 20


def extract_sample(
    target: Warehouse, orders: DataFrame, masters: Mapping[str, DataFrame], seed: int
) -> DataFrame:
    """Write a stratified sample of customers to ``target``, with all their orders and the referenced master rows.

    Returns the sampled IDs, each with a ``weight`` for estimating population totals. An ID's random value is
    independent of its segment, so IDs that cannot be sampled in any segment are filtered out before aggregation.
    """
    random_value = RandomColumnGenerator(seed, F.col("customer_id")).fraction("sample")
    is_candidate = random_value < 1 / min(VIP_WEIGHT, NON_VIP_WEIGHT)
    weight = F.when(F.col("customer_segment") == "VIP", VIP_WEIGHT).otherwise(
        NON_VIP_WEIGHT
    )
    with scratch_scope():
        candidate_orders = materialize(orders.filter(is_candidate))
        sampled_customers = target.table("gold", "sampled_customers").replace(
            CUSTOMER.build(
                candidate_orders, masters[CUSTOMER.master_table].filter(is_candidate)
            )
            .select(
                "customer_id",
                "customer_segment",
                "total_orders",
                "lifetime_value",
                weight.alias("weight"),
            )
            .filter(F.isnotnull("customer_id") & (random_value < 1 / F.col("weight")))
            .distinct()
        )
        sampled_orders = get_model_table(target, SILVER_TABLE).replace(
            _filter_by_matching_keys(candidate_orders, sampled_customers, "customer_id")
        )
    key_sources = {
        CUSTOMER: sampled_customers,
        RIDER: sampled_orders,
        RESTAURANT: sampled_orders,
    }
    store_raw_tables(
        target,
        {
            dim.master_table: _filter_by_matching_keys(
                masters[dim.master_table], keys_df, dim.key
            )
            for dim, keys_df in key_sources.items()
        },
    )
    return sampled_customers


def _filter_by_matching_keys(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    return salted_join(df, keys_df.select(join_key).distinct(), join_key, "left_semi")
