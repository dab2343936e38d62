"""Identity resolution for customer accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cleaning import trim_to_null
from tiffin.functions.measures import money_sum, zero_if_null
from tiffin.operators.components import connected_components
from tiffin.operators.joins import salted_join
from tiffin.operators.rows import explode_records
from tiffin.sources.scratch import materialize

PHONE_DIGITS = 10


def resolve_identities(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each account to a ``person_id`` and add that person's account count, order count and total spend.

    Accounts are linked transitively by matching phone number, or by matching name and city. The ``person_id`` is the
    lowest customer ID in the connected component.
    """
    spend = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("grand_total").alias("value")
    )
    accounts = materialize(
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(
            connected_components(_build_account_edges(customers)).toDF(
                "customer_id", "root"
            ),
            "customer_id",
            "left",
        )
        .join(spend, "customer_id", "left")
        .selectExpr(
            "customer_id", "coalesce(root, customer_id) AS person_id", "orders", "value"
        )
    )
    person_totals = accounts.groupBy("person_id").agg(
        F.count("*").alias("accounts"),
        zero_if_null(F.sum("orders")).alias("person_orders"),
        money_sum("value").alias("person_value"),
    )
    return salted_join(
        accounts.select("customer_id", "person_id"), person_totals, "person_id"
    )


def normalize_phone(phone: Column | str) -> Column:
    """Strip formatting from a phone number and keep its last ten digits.

    Return null if there are fewer than ten digits or all ten are identical, which indicates a placeholder.
    """
    digits = F.right(F.regexp_replace(phone, "[^0-9]", ""), F.lit(PHONE_DIGITS))
    return F.when(
        (F.length(digits) == PHONE_DIGITS) & ~digits.rlike(r"^(\d)\1*$"), digits
    )


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest ID sharing a match key, connecting each group without generating all pairs."""
    name, city = (F.lower(trim_to_null(column)) for column in ("customer_name", "city"))
    # Phone keys use an empty place to match across cities. Name keys cannot collide with them, because names without
    # a city are dropped.
    exploded_keys = explode_records(
        [
            {"trait": normalize_phone("phone"), "place": ""},
            {"trait": name, "place": city},
        ]
    )
    match_keys = customers.select("customer_id", exploded_keys).dropna()
    key_stats = match_keys.groupBy("trait", "place").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("holders")
    )
    shared_keys = materialize(key_stats.filter("holders > 1"))
    return salted_join(match_keys, shared_keys, ["trait", "place"], "inner").select(
        "customer_id", "lowest"
    )
