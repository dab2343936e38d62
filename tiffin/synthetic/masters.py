"""Generate synthetic customer, rider and restaurant master tables of any size."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.draws import RandomColumnGenerator
from tiffin.settings import SERVICE_CITIES

# Categorical values for generated rows.
VEHICLES = ("Motorcycle", "Bicycle", "E-bike")
CUISINES = (
    "Filipino",
    "BBQ & Grill",
    "Fast Food",
    "Chinese",
    "Japanese",
    "Korean",
    "Western",
    "Seafood",
    "Desserts",
)
RESTAURANT_NAME_SUFFIXES = ("Grill", "Kitchen", "Eats", "House", "Diner")

_SYLLABLES = "".join(
    consonant + vowel for consonant, vowel in product("bdgklmnprst", "aeiou")
)


def format_serial_id(prefix: str, number_col: str, min_digits: int) -> Column:
    """Build an ID from ``prefix`` and ``number_col``, zero-padding the number to ``min_digits`` without truncation."""
    return F.expr(
        f"'{prefix}' || lpad({number_col}, greatest({min_digits}, length({number_col})), '0')"
    )


def customers(spark: SparkSession, num_rows: int, seed: int, as_of: date) -> DataFrame:
    """Generate customers with signup dates between one and three years before ``as_of``."""
    rng = RandomColumnGenerator(seed, F.col("id"))
    earliest, latest = (F.add_months(F.lit(as_of), -12 * years) for years in (3, 1))
    offset_days = F.floor(
        rng.fraction("signup") * (F.datediff(latest, earliest) + 1)
    ).cast("int")
    return spark.range(1, num_rows + 1).select(
        format_serial_id("C", "id", 4).alias("customer_id"),
        _generate_name(rng, "customer").alias("customer_name"),
        rng.one_of("customer city", SERVICE_CITIES).alias("city"),
        F.concat(
            F.lit("0"), rng.integer("phone", 9 * 10**9, 10**10 - 1).cast("string")
        ).alias("phone"),
        F.date_add(earliest, offset_days).alias("signup_date"),
    )


def riders(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate riders with a base city and a vehicle."""
    rng = RandomColumnGenerator(seed, F.col("id"))
    return spark.range(1, num_rows + 1).select(
        format_serial_id("R", "id", 3).alias("rider_id"),
        _generate_name(rng, "rider").alias("rider_name"),
        rng.one_of("rider city", SERVICE_CITIES).alias("city"),
        rng.one_of("vehicle", VEHICLES).alias("vehicle"),
    )


def build_restaurants(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate restaurants with a cuisine and a base city."""
    rng = RandomColumnGenerator(seed, F.col("id"))
    name = F.concat_ws(
        " ",
        _generate_name(rng, "restaurant"),
        rng.one_of("ending", RESTAURANT_NAME_SUFFIXES),
    )
    return spark.range(1, num_rows + 1).select(
        format_serial_id("REST", "id", 4).alias("restaurant_id"),
        name.alias("restaurant_name"),
        rng.one_of("cuisine", CUISINES).alias("cuisine_type"),
        rng.one_of("restaurant city", SERVICE_CITIES).alias("city"),
    )


def _generate_name(rng: RandomColumnGenerator, entity: str) -> Column:
    """Generate a name of two capitalised words, with two and three random syllables respectively."""
    indices = (
        rng.integer(f"{entity} syllable {position}", 0, len(_SYLLABLES) // 2 - 1)
        for position in range(5)
    )
    syllables = [
        F.substring(F.lit(_SYLLABLES), (index * 2 + 1).cast("int"), 2)
        for index in indices
    ]
    return F.initcap(F.concat(*syllables[:2], F.lit(" "), *syllables[2:]))
