"""Rule-based flags, segments and tiers for the gold tables. Rules are evaluated in order; the first match applies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business thresholds. Hour ranges are inclusive; tier thresholds are (minimum orders, minimum mean rating).
LUNCH_HOURS = (11, 13)
DINNER_HOURS = (17, 20)
HIGH_VALUE_THRESHOLD = 500
VIP_SPEND_THRESHOLD = 10000
REGULAR_SPEND_THRESHOLD = 3000
ELITE_RIDER_THRESHOLDS = (50, 4.5)
EXPERIENCED_RIDER_THRESHOLDS = (20, 3.5)
TOP_RATED_RESTAURANT_THRESHOLDS = (30, 4.5)
POPULAR_RESTAURANT_MIN_ORDERS = 15

LUNCH_RUSH = "Lunch Rush"
DINNER_RUSH = "Dinner Rush"
RIDER_TIERS = ("Inactive", "Active", "Experienced", "Elite")


def has_status(status: str) -> Column:
    """Check whether ``delivery_status`` exactly matches ``status``. Return null if the column is null."""
    return F.col("delivery_status") == status


def time_of_day_segment(hour: Column) -> Column:
    """Classify an hour of the day as lunch rush, dinner rush or off-peak."""
    return (
        F.when(hour.between(*LUNCH_HOURS), LUNCH_RUSH)
        .when(hour.between(*DINNER_HOURS), DINNER_RUSH)
        .otherwise("Off-Peak")
    )


def is_weekend(day_name: Column) -> Column:
    """Check whether an abbreviated day name is ``Sat`` or ``Sun``. Return false for null input."""
    return day_name.isin("Sat", "Sun").eqNullSafe(True)


def is_high_value(order_total: Column) -> Column:
    """Check whether the order total, excluding the delivery fee, exceeds ``HIGH_VALUE_THRESHOLD``."""
    return order_total > HIGH_VALUE_THRESHOLD


def customer_segment(orders: Column, lifetime_value: Column) -> Column:
    """Assign a customer segment based on order count and lifetime value."""
    return (
        F.when(lifetime_value >= VIP_SPEND_THRESHOLD, "VIP")
        .when(lifetime_value >= REGULAR_SPEND_THRESHOLD, "Regular")
        .when(orders > 0, "New")
        .otherwise("Inactive")
    )


def rider_tier(deliveries: Column, rating: Column) -> Column:
    """Assign a rider tier based on delivery count and rounded mean rating."""
    return (
        F.when(
            _meets_tier_thresholds(deliveries, rating, ELITE_RIDER_THRESHOLDS), "Elite"
        )
        .when(
            _meets_tier_thresholds(deliveries, rating, EXPERIENCED_RIDER_THRESHOLDS),
            "Experienced",
        )
        .when(deliveries > 0, "Active")
        .otherwise("Inactive")
    )


def restaurant_tier(orders: Column, rating: Column) -> Column:
    """Assign a restaurant tier based on order count and rounded mean rating."""
    return (
        F.when(
            _meets_tier_thresholds(orders, rating, TOP_RATED_RESTAURANT_THRESHOLDS),
            "Top Rated",
        )
        .when(orders >= POPULAR_RESTAURANT_MIN_ORDERS, "Popular")
        .when(orders > 0, "Active")
        .otherwise("New / Inactive")
    )


def _meets_tier_thresholds(
    orders: Column, rating: Column, thresholds: tuple[int, float]
) -> Column:
    min_orders, min_rating = thresholds
    return (orders >= min_orders) & (rating >= min_rating)
