"""Consistency checks between orders and master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import trim_to_null
from tiffin.operators.joins import look_up, salted_join
from tiffin.operators.rows import explode_records, union_with_label
from tiffin.operators.sizes import materialize_if_large
from tiffin.settings import UNKNOWN_CITY
from tiffin.sources.scratch import materialize


def find_master_mismatches(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return one row per order and failed check: ``city``, ``cuisine`` or ``before_signup``.

    An id may have any number of master rows, and an order only needs to match one. Orders are first compared with the
    minimum value per id; only the few mismatches are then checked against the id's other values.
    """
    customer_attrs = customers.select(
        "customer_id", _normalize_text("city").alias("home"), "signup_date"
    )
    restaurant_attrs = restaurants.select(
        "restaurant_id", _normalize_text("cuisine_type").alias("menu")
    )
    lookups = {
        "customer_id": customer_attrs.groupBy("customer_id").agg(
            F.min("home").alias("home"), F.min("signup_date").alias("signup")
        ),
        "restaurant_id": restaurant_attrs.groupBy("restaurant_id").agg(
            F.min("menu").alias("menu")
        ),
    }
    order_attrs = materialize_if_large(
        orders.select("order_id", "order_date", "city", "cuisine_type", *lookups)
    )
    enriched = look_up(order_attrs, lookups)

    city = F.nullif(_normalize_text("city"), F.lit(UNKNOWN_CITY.upper()))
    cuisine = _normalize_text("cuisine_type")
    master_city, master_cuisine, order_date, signup_date = map(
        F.col, ("home", "menu", "order_date", "signup")
    )
    checks = [
        _build_check("city", "customer_id", city, master_city, city != master_city),
        _build_check(
            "cuisine",
            "restaurant_id",
            cuisine,
            master_cuisine,
            cuisine != master_cuisine,
        ),
        _build_check(
            "before_signup",
            "customer_id",
            order_date.cast("string"),
            signup_date.cast("string"),
            order_date < signup_date,
        ),
    ]
    candidates = materialize(
        enriched.select("order_id", explode_records(checks))
        .filter("fails")
        .drop("fails")
    )
    master_values = {
        "city": customer_attrs.selectExpr("customer_id AS id", "home AS order_value"),
        "cuisine": restaurant_attrs.selectExpr(
            "restaurant_id AS id", "menu AS order_value"
        ),
    }
    accepted_values = union_with_label(master_values, "check_name").distinct()
    return salted_join(
        candidates, accepted_values, accepted_values.columns, "left_anti"
    ).drop("id")


def _normalize_text(column: str) -> Column:
    return F.upper(trim_to_null(column))


def _build_check(
    name: str, key: str, order_value: Column, master_value: Column, fails: Column
) -> dict[str, Column | str]:
    return dict(
        check_name=name,
        id=F.col(key),
        order_value=order_value,
        master_value=master_value,
        fails=fails,
    )
