"""Unsupervised anomaly scoring of orders for fraud review.

Each order gets five signals, where higher is more suspicious. Fitting estimates the tail probability of each level.
An order's score is the total surprisal of its levels in bits, as in Li et al., "ECOD: Unsupervised Outlier Detection
Using Empirical Cumulative Distribution Functions" (TKDE 2022). The largest term is reported as the reason.
"""

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.dates import hour_start
from tiffin.ml.store import ModelStore
from tiffin.operators.hot_keys import find_hot_keys
from tiffin.operators.joins import look_up, salted_join
from tiffin.operators.rows import union_by_name
from tiffin.settings import CANCELLED, FAILED, RETURNED
from tiffin.sources.scratch import materialize, materialize_all
from tiffin.sources.warehouse import Warehouse

# Roughly one order in a thousand reaches this score by chance.
REVIEW_THRESHOLD_BITS = 18

# An account counts as new on its signup date and for this many days after.
NEW_ACCOUNT_DAYS = 7

_MODEL_NAME = "order_review"

# SQL expression for each signal, scaled so that typical orders are near 0 and one level is a meaningful difference.
_SIGNALS = {
    "unusual_price": "abs(log_price - usual_log_price) * 6",
    "order_burst": "log2(orders_that_hour) * 3",
    "same_rider": "(orders_with_rider - 1) / (customer_orders + 5) * 30",
    "unpaid_cash_orders": "IF(is_cash, unpaid_cash_orders / (cash_orders + 3), 0) * 20",
    "large_order_on_new_account": (
        f"IF(datediff(order_date, signup_date) BETWEEN 0 AND {NEW_ACCOUNT_DAYS}, log2(order_total / 250), 0) * 3"
    ),
}


def compute_order_signals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's ids and a non-negative level per signal. Signals that can't be computed default to 0."""
    is_cash = (
        F.upper("payment_method").isin("CASH", "CASH ON DELIVERY").eqNullSafe(True)
    )
    df = materialize(
        orders.select(
            *(
                "order_id",
                "customer_id",
                "rider_id",
                "restaurant_id",
                "order_date",
                "order_total",
            ),
            is_cash.alias("is_cash"),
            (
                is_cash & F.col("delivery_status").isin(CANCELLED, FAILED, RETURNED)
            ).alias("is_unpaid"),
            F.expr("ln(double(nullif(order_total, 0)) / item_count) AS log_price"),
            hour_start(F.col("order_datetime")).alias("hour"),
        )
    )
    prices = materialize(
        df.groupBy("restaurant_id").agg(F.avg("log_price").alias("usual_log_price"))
    )
    signups = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    (hot_keys,) = find_hot_keys(df, ["customer_id"])
    hot_df, regular_df = hot_keys.split(df) if hot_keys else (None, df)
    parts = [
        _add_customer_stats_by_window(
            salted_join(regular_df, prices, "restaurant_id"), signups
        )
    ]
    if hot_keys:
        parts.append(
            _add_customer_stats_by_join(hot_df, hot_keys.split(signups)[0], prices)
        )
    levels = [
        f"int(greatest({signal}, 0)) AS {name}" for name, signal in _SIGNALS.items()
    ]
    return union_by_name(
        part.selectExpr("order_id", "customer_id", "rider_id", *levels)
        for part in parts
    )


def _account_counts() -> dict[str, Column]:
    return {
        "customer_orders": F.count("order_date"),
        "cash_orders": F.count_if("is_cash"),
        "unpaid_cash_orders": F.count_if("is_unpaid"),
    }


def _add_customer_stats_by_window(df: DataFrame, signups: DataFrame) -> DataFrame:
    """Add customer statistics to each order. The join and all windows share a single shuffle by customer."""
    count = F.count("order_date")
    stats = {
        **{
            name: agg.over(Window.partitionBy("customer_id"))
            for name, agg in _account_counts().items()
        },
        "orders_that_hour": count.over(Window.partitionBy("customer_id", "hour")),
        "orders_with_rider": F.when(
            F.isnotnull("rider_id"),
            count.over(Window.partitionBy("customer_id", "rider_id")),
        ),
    }
    known_customer_stats = {
        name: F.when(F.isnotnull("customer_id"), stat) for name, stat in stats.items()
    }
    return df.join(signups, "customer_id", "left").withColumns(known_customer_stats)


def _add_customer_stats_by_join(
    df: DataFrame, signups: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join customer statistics and mean restaurant log prices, for customers with too many orders for one task."""
    count = F.count("order_date")
    has_customer = F.isnotnull("customer_id")
    keyed = df.withColumns(
        {
            "sitting": F.when(has_customer, F.xxhash64("customer_id", "hour")),
            "pairing": F.when(
                has_customer & F.isnotnull("rider_id"),
                F.xxhash64("customer_id", "rider_id"),
            ),
        }
    )
    accounts = df.groupBy("customer_id").agg(
        *(agg.alias(name) for name, agg in _account_counts().items())
    )
    lookups = {
        "customer_id": accounts.join(signups, "customer_id", "left"),
        "sitting": keyed.groupBy("sitting")
        .agg(count.alias("orders_that_hour"))
        .filter("orders_that_hour > 1"),
        "pairing": keyed.groupBy("pairing")
        .agg(count.alias("orders_with_rider"))
        .filter("orders_with_rider > 1"),
    }
    return look_up(keyed, {**materialize_all(lookups), "restaurant_id": prices})


def fit_anomaly_model(warehouse: Warehouse, signals: DataFrame) -> None:
    """Compute and save the surprisal of reaching each signal level. Only the histograms are collected to the driver.

    Levels are logarithms or ratios, so there are a few hundred at most.
    """
    counts = {name: Counter() for name in _SIGNALS}
    levels = signals.unpivot([], list(_SIGNALS), "signal", "level")
    for name, level, count in levels.groupBy("signal", "level").count().collect():
        counts[name][level] = count
    ModelStore(warehouse, _MODEL_NAME).publish(
        **{name: _compute_surprisal(histogram) for name, histogram in counts.items()}
    )


def compute_review_scores(warehouse: Warehouse, signals: DataFrame) -> DataFrame:
    """Return each order's ``score``, top contributing signal (null if the score is 0) and review flag."""
    surprisal = ModelStore(warehouse, _MODEL_NAME).current()
    terms = {name: _bits(name, surprisal[name]) for name in _SIGNALS}
    top_signal = F.greatest(
        *(
            F.expr(f"struct({term} AS bits, '{name}' AS signal)")
            for name, term in terms.items()
        )
    )
    score = F.expr(" + ".join(terms.values()))
    return signals.select(
        *("order_id", "customer_id", "rider_id"),
        score.alias("score"),
        F.when(score > 0, top_signal["signal"]).alias("main_reason"),
        (score >= REVIEW_THRESHOLD_BITS).alias("needs_review"),
    )


def _compute_surprisal(histogram: Counter) -> list[float]:
    """Return the surprisal in bits of reaching each level, from 0 to one above the highest observed level."""
    tail_counts = list(
        accumulate(
            histogram[level] for level in range(max(histogram, default=0) + 1, -1, -1)
        )
    )[::-1]
    return [
        round(math.log2((tail_counts[0] + 1) / (count + 1)), 6) for count in tail_counts
    ]


def _bits(level_col: str, surprisal: list[float]) -> str:
    """Build SQL for a level's surprisal. Each level past the fitted range adds one bit, so outliers don't tie."""
    max_level = len(surprisal) - 1
    return f"double(array{tuple(surprisal)}[least({level_col}, {max_level})] + greatest({level_col} - {max_level}, 0))"
