"""Market basket analysis of the cuisines that customers order."""

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import safe_divide
from tiffin.operators.joins import salted_join
from tiffin.sources.scratch import materialize


def mine_cuisine_association_rules(
    orders_df: DataFrame, min_support: float = 0.02, min_confidence: float = 0.5
) -> DataFrame:
    """Return the cuisine association rules that meet the minimum support and confidence.

    A customer's basket is the set of cuisines they have ordered. Infrequent cuisines can't appear in a rule and are
    filtered out before baskets are built, which bounds basket size even for accounts with many junk values. FP-growth
    then finds the frequent itemsets. Thresholds use integer arithmetic, so a rule exactly at a threshold is included.
    """
    order_cuisines_df = orders_df.select(
        "customer_id", F.upper("cuisine_type").alias("cuisine")
    )
    customer_cuisines_df = materialize(
        order_cuisines_df.dropna().filter("cuisine != ''").distinct()
    )
    basket_count = customer_cuisines_df.select("customer_id").distinct().count()
    total_baskets = F.lit(basket_count).cast("bigint")
    cuisine_counts_df = customer_cuisines_df.groupBy("cuisine").agg(
        F.count("*").alias("cuisine_customers")
    )
    frequent_cuisines_df = materialize(
        cuisine_counts_df.filter(
            _meets_min_ratio(F.col("cuisine_customers"), total_baskets, min_support)
        )
    )
    # Keep customers with only infrequent cuisines as empty baskets, because support is a fraction of all baskets.
    baskets_df = materialize(
        salted_join(customer_cuisines_df, frequent_cuisines_df, "cuisine")
        .groupBy("customer_id")
        .agg(
            F.expr(
                "collect_list(IF(cuisine_customers IS NULL, NULL, cuisine)) AS items"
            )
        )
        .drop("customer_id")
    )
    relaxed_min_support = max(min_support - 0.5 / max(basket_count, 1), 0.0)
    raw_itemsets_df = (
        FPGrowth(minSupport=relaxed_min_support).fit(baskets_df).freqItemsets
    )
    itemsets_df = materialize(
        raw_itemsets_df.select(
            F.sort_array("items").alias("items"), F.col("freq").alias("customers")
        )
    )

    customer_count = F.col("customers")
    confidence = safe_divide(F.col("customers"), F.col("antecedent_customers"))
    return (
        itemsets_df.filter(_meets_min_ratio(customer_count, total_baskets, min_support))
        .withColumn("cuisine", F.explode("items"))
        .withColumn("others", F.expr("array_remove(items, cuisine)"))
        .join(itemsets_df.toDF("others", "antecedent_customers"), "others")
        .join(frequent_cuisines_df, "cuisine")
        .filter(
            _meets_min_ratio(
                customer_count, F.col("antecedent_customers"), min_confidence
            )
        )
        .select(
            F.array_join("others", "|").alias("antecedent"),
            F.col("cuisine").alias("consequent"),
            customer_count,
            safe_divide(customer_count, total_baskets).alias("support"),
            confidence.alias("confidence"),
            safe_divide(
                confidence, safe_divide(F.col("cuisine_customers"), total_baskets)
            ).alias("lift"),
        )
    )


def _meets_min_ratio(count: Column, total: Column, min_ratio: float) -> Column:
    threshold = Fraction(str(min_ratio))
    return count * threshold.denominator >= total * threshold.numerator
