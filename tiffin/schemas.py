"""Explicit schemas for all inputs. Schemas are never inferred, and every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RAW_RATING = DecimalType(18, 6)
RATING = DecimalType(2, 1)
MEAN_RATING = DecimalType(3, 2)
PERCENT = DecimalType(5, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _joined(*schemas: StructType) -> StructType:
    """Merge schemas in order, deduplicating fields by name."""
    return StructType(
        list({field.name: field for schema in schemas for field in schema}.values())
    )


ORDERS = _build_schema(
    order_id=TEXT,
    order_datetime=TIMESTAMP_NTZ,
    customer_id=TEXT,
    rider_id=TEXT,
    restaurant_id=TEXT,
    city=TEXT,
    cuisine_type=TEXT,
    item_count=IntegerType(),
    order_total=MONEY,
    delivery_fee=MONEY,
    payment_method=TEXT,
    delivery_status=TEXT,
    customer_rating=RAW_RATING,
)
CUSTOMERS = _build_schema(
    customer_id=TEXT, customer_name=TEXT, city=TEXT, phone=TEXT, signup_date=DateType()
)
RIDERS = _build_schema(rider_id=TEXT, rider_name=TEXT, city=TEXT, vehicle=TEXT)
RESTAURANTS = _build_schema(
    restaurant_id=TEXT, restaurant_name=TEXT, cuisine_type=TEXT, city=TEXT
)

ORDER_FEED = _joined(
    _build_schema(record_id=LongType(), arrived_at=TIMESTAMP_NTZ), ORDERS
)
CUSTOMER_UPDATES = _joined(
    _build_schema(
        update_id=LongType(), changed_at=TIMESTAMP_NTZ, is_deleted=BooleanType()
    ),
    CUSTOMERS,
)
LANDED_FILES = _build_schema(
    file_id=LongType(), target_table=TEXT, landed_at=TIMESTAMP_NTZ, content=TEXT
)

RAW_TABLES = {
    "raw_orders": ORDERS,
    "raw_customers": CUSTOMERS,
    "raw_riders": RIDERS,
    "raw_restaurants": RESTAURANTS,
}
INPUT_TABLES = {
    **RAW_TABLES,
    "order_feed": ORDER_FEED,
    "customer_updates": CUSTOMER_UPDATES,
    "landed_files": LANDED_FILES,
}

# The union of all raw table columns, for outputs that combine the four tables.
COMBINED_RAW_SCHEMA = _joined(*RAW_TABLES.values())

# The order columns that reference the master tables.
FOREIGN_KEYS = ("customer_id", "rider_id", "restaurant_id")
