"""Streaming jobs over the latest version of each order, which a correction may supersede at any time."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import hour_start
from tiffin.functions.measures import money_sum, status_count
from tiffin.incremental.orders import OrderStore
from tiffin.incremental.star_schema import StarSchema
from tiffin.incremental.tables import TimePartitionedTable
from tiffin.plans.dimensions import RIDER
from tiffin.plans.refresh import GOLD_TABLES, get_model_table
from tiffin.schemas import ORDERS
from tiffin.settings import CANCELLED, DELIVERED, FAILED
from tiffin.streaming.job import StreamJob


class FactUpsert(StreamJob):
    """Upserts each micro-batch into the delivery fact table."""

    name = "fact_upsert"

    @cached_property
    def _fact(self) -> OrderStore:
        return OrderStore.of_fact(self.warehouse)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._fact.merge(batch, self.rules(), f"{self.name}-{batch_id}")

    def result(self) -> DataFrame:
        return self._fact.table.read()


class HourlyCityOrders(StreamJob):
    """Maintains hourly order counts and revenue per city.

    When an order changes, both its old and new hours are recomputed, so an hour with no remaining orders is removed.
    """

    name = "hourly_city_orders"

    @cached_property
    def _orders(self) -> OrderStore:
        return OrderStore(
            self.warehouse,
            "state",
            self.name,
            lambda df: df.select(*ORDERS.names, "grand_total"),
        )

    @cached_property
    def _totals(self) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.warehouse, "gold", self.name, "hour_start", like=self._orders.table
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._orders.merge(batch, self.rules(), str(batch_id))
        for _, changes in self._orders.journal.unseen_by(self._totals):
            self._total_afresh(self._orders.table.partitions_of(changes))

    def result(self) -> DataFrame:
        return self._totals.read()

    def _total_afresh(self, partitions: list[str]) -> None:
        group_keys = [
            F.upper("city").alias("city"),
            hour_start(F.col("order_datetime")).alias("hour_start"),
        ]
        totals = (
            self._orders.table.read(partitions)
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("orders"),
                money_sum("grand_total").alias("revenue"),
                status_count(DELIVERED).alias("delivered_orders"),
                status_count(CANCELLED).alias("cancelled_orders"),
                status_count(FAILED).alias("failed_orders"),
            )
        )
        self._totals.replace_partitions(totals, partitions)


class WholeStarSchema(StreamJob):
    """Incrementally maintains silver, the fact table and all three dimensions, bootstrapped from the raw layer."""

    name = "star_schema"
    gold_tables = GOLD_TABLES

    @cached_property
    def _star(self) -> StarSchema:
        return StarSchema(self.warehouse, self.gold_tables)

    def reset(self) -> None:
        """Bootstrap the tables from the raw orders that predate the stream. Call once before the first batch."""
        self._star.reset(self.rules())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._star.apply(f"{self.name}-{batch_id}", self.rules(), batch)

    def result(self) -> DataFrame:
        return get_model_table(self.warehouse, self.gold_tables[0]).read()


class RiderDimension(WholeStarSchema):
    """Incrementally maintains only the silver orders and the rider dimension."""

    name = "rider_dimension"
    gold_tables = (RIDER.name,)
