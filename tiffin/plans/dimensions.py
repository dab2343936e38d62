"""The customer, rider and restaurant dimensions: master rows enriched with order metrics and a segment or tier.

Master tables are neither trimmed nor deduplicated, so duplicate master rows carry over to the dimension. For entities
with no orders, counts and amounts are 0 and the other metrics are null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import labels
from tiffin.functions.measures import zero_if_null, percentage
from tiffin.operators.joins import salted_join
from tiffin.plans import summaries


def customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the master data attributes of the customer dimension."""
    return customers.selectExpr(
        "customer_id",
        "customer_name",
        "city AS home_city",
        "phone",
        "date(signup_date) AS signup_date",
    )


def rider_attributes(riders: DataFrame) -> DataFrame:
    """Select the master data attributes of the rider dimension."""
    return riders.selectExpr("rider_id", "rider_name", "city AS base_city", "vehicle")


def restaurant_attributes(restaurants: DataFrame) -> DataFrame:
    """Select the master data attributes of the restaurant dimension."""
    return restaurants.selectExpr(
        "restaurant_id", "restaurant_name", "cuisine_type", "city AS base_city"
    )


def with_metrics(
    attributes: DataFrame, summary: DataFrame, zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Join summary metrics onto the master rows. The join key is the first column of both DataFrames."""
    joined = salted_join(attributes, summary, attributes.columns[0])
    return joined.withColumns({name: zero_if_null(name) for name in zero_fill_cols})


def describe_customers(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich customers with their lifetime metrics, preferences and value segment."""
    zero_fill_cols = [
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "delivered_orders",
        "cancelled_orders",
    ]
    enriched = with_metrics(
        customer_attributes(customers),
        summaries.customer_metrics(summary),
        zero_fill_cols,
    )
    segment = labels.customer_segment(F.col("total_orders"), F.col("lifetime_value"))
    return enriched.withColumn("customer_segment", segment)


def describe_riders(summary: DataFrame, riders: DataFrame) -> DataFrame:
    """Enrich riders with their delivery performance, fees earned and tier."""
    count_cols = [
        "total_deliveries",
        "successful_deliveries",
        "failed_deliveries",
        "cancelled_deliveries",
    ]
    zero_fill_cols = [
        *count_cols,
        "total_delivery_fees_earned",
        "unique_customers_served",
    ]
    enriched = with_metrics(
        rider_attributes(riders), summaries.rider_metrics(summary), zero_fill_cols
    )
    insert_index = enriched.columns.index(count_cols[-1]) + 1
    return enriched.select(
        *enriched.columns[:insert_index],
        percentage(F.col("successful_deliveries"), F.col("total_deliveries")).alias(
            "success_rate_pct"
        ),
        *enriched.columns[insert_index:],
        labels.rider_tier(
            F.col("total_deliveries"), F.col("avg_customer_rating")
        ).alias("rider_tier"),
    )


def describe_restaurants(summary: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Enrich restaurants with their revenue, rating, unique customer count and tier."""
    zero_fill_cols = [
        "total_orders",
        "successful_orders",
        "total_revenue",
        "avg_order_value",
        "unique_customers",
    ]
    enriched = with_metrics(
        restaurant_attributes(restaurants),
        summaries.restaurant_metrics(summary),
        zero_fill_cols,
    )
    tier = labels.restaurant_tier(F.col("total_orders"), F.col("avg_rating_received"))
    return enriched.withColumn("restaurant_tier", tier)


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table, used by the jobs that publish or maintain it.

    Attributes:
        role: The entity's role in an order: customer, rider or restaurant.
        label: Name of the segment or tier column.
        describe: Builds the dimension rows from the order summary and the master rows.
    """

    role: str
    label: str
    describe: Callable[[DataFrame, DataFrame], DataFrame]

    def build(self, orders: DataFrame, master_df: DataFrame) -> DataFrame:
        """Build the dimension from silver orders and master rows."""
        return self.describe(summaries.summarise_by_role(orders, self.role), master_df)

    @staticmethod
    def master_rows(dimension_df: DataFrame) -> DataFrame:
        """Rename the columns of a stored dimension back to their master table names."""
        return dimension_df.withColumnsRenamed(
            {"home_city": "city", "base_city": "city"}
        )

    @property
    def name(self) -> str:
        """The name of the gold table."""
        return f"dim_{self.role}"

    @property
    def key(self) -> str:
        """The join key shared by the dimension, its master table and the orders."""
        return f"{self.role}_id"

    @property
    def modes(self) -> tuple[str, ...]:
        """The order columns for which the dimension reports the mode (most frequent value)."""
        return summaries.MODE_COLUMNS[self.role]

    @property
    def counted(self) -> tuple[str, ...]:
        """The order columns for which the dimension reports a distinct count."""
        return summaries.DISTINCT_COUNT_COLUMNS[self.role]

    @property
    def master_table(self) -> str:
        """The name of the raw master table."""
        return f"raw_{self.role}s"

    @property
    def master_view(self) -> str:
        """The name of the bronze view over the master table."""
        return f"bronze_{self.role}s"


CUSTOMER = Dimension("customer", "customer_segment", describe_customers)
RIDER = Dimension("rider", "rider_tier", describe_riders)
RESTAURANT = Dimension("restaurant", "restaurant_tier", describe_restaurants)
DIMENSIONS = {dimension.name: dimension for dimension in (CUSTOMER, RIDER, RESTAURANT)}


def build_dimensions(
    orders: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build all three dimensions, keyed by table name, from silver orders and the raw master tables."""
    return {
        name: dimension.build(orders, raw_tables[dimension.master_table])
        for name, dimension in DIMENSIONS.items()
    }
