"""Full refresh of the warehouse from its raw layer, with support for resuming after a failure."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.dates import wall_clock
from tiffin.functions.measures import money_sum
from tiffin.operators.rows import union_by_name
from tiffin.operators.sizes import scale_shuffle_partitions
from tiffin.plans.bronze import BRONZE_VIEWS, attach_raw_tables, publish_views
from tiffin.plans.dimensions import DIMENSIONS
from tiffin.plans.fact import build_delivery_fact
from tiffin.plans.silver import clean_stored_orders
from tiffin.schemas import MONEY_TOTAL
from tiffin.session import map_concurrently
from tiffin.settings import CleaningRules
from tiffin.sources.files import JsonLog
from tiffin.sources.scratch import scratch_scope
from tiffin.sources.warehouse import Table, Warehouse

SILVER_TABLE = "silver_orders"
FACT_TABLE = "fct_delivery"
GOLD_TABLES = (FACT_TABLE, *DIMENSIONS)
BUILT_TABLES = (SILVER_TABLE, *GOLD_TABLES)
LAYER_BY_NAME = {
    **dict.fromkeys(BRONZE_VIEWS, "bronze"),
    SILVER_TABLE: "silver",
    **dict.fromkeys(GOLD_TABLES, "gold"),
}

# The column summed to compute each table's or view's control total.
CONTROL_TOTALS = {
    "bronze_orders": "order_total",
    "silver_orders": "grand_total",
    "fct_delivery": "grand_total",
    "dim_customer": "lifetime_value",
    "dim_rider": "total_delivery_fees_earned",
    "dim_restaurant": "total_revenue",
}


def refresh(
    warehouse: Warehouse, rules: CleaningRules, data_dir: str | None = None
) -> None:
    """Rebuild bronze, silver and gold from the raw tables in ``data_dir``, or from the stored raw layer if omitted."""
    if data_dir is not None:
        attach_raw_tables(warehouse, data_dir)
    RefreshRun.start(warehouse, rules).build()


def resume(warehouse: Warehouse) -> list[str]:
    """Resume the last refresh with its original settings and return the names of the tables built by this call."""
    rebuilt_tables = RefreshRun.last(warehouse).build()
    for table in (
        get_model_table(warehouse, name)
        for name in BUILT_TABLES
        if name not in rebuilt_tables
    ):
        if table.exists():
            table.register()
    return rebuilt_tables


def register(warehouse: Warehouse) -> None:
    """Register an existing warehouse in a new session's catalog so that it can be queried with SQL."""
    publish_views(warehouse)
    for name in BUILT_TABLES:
        get_model_table(warehouse, name).register()


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Return the silver or gold table with the given name."""
    return warehouse.table(LAYER_BY_NAME[name], name)


@dataclass(frozen=True)
class RefreshRun:
    """A full refresh run. Its settings are persisted at the start, and each table records the run that published it.

    Publishing a table and marking it finished are therefore one atomic step, so resuming never repeats or skips a
    table. A run also records its completion, after which it rebuilds nothing, even if the tables have since changed.

    Attributes:
        is_incremental: Whether the run lays out the tables for incremental loads. If interrupted, such a run must be
            rerun rather than resumed.
    """

    warehouse: Warehouse
    run_id: str
    rules: CleaningRules
    is_incremental: bool = False
    is_finished: bool = False

    @classmethod
    def start(
        cls, warehouse: Warehouse, rules: CleaningRules, is_incremental: bool = False
    ) -> "RefreshRun":
        """Record a new run with all tables pending."""
        run = cls(warehouse, uuid.uuid4().hex, rules, is_incremental)
        run._record()
        return run

    @classmethod
    def last(cls, warehouse: Warehouse) -> "RefreshRun":
        """Load the most recently started run from the run log."""
        record = _get_run_log(warehouse).latest()
        if record is None:
            raise LookupError(f"No refresh has been started in {warehouse.location}")
        rules = CleaningRules(
            datetime.fromisoformat(record["as_of"]), tuple(record["cities"])
        )
        return cls(
            warehouse,
            record["run_id"],
            rules,
            record.get("incremental", False),
            record.get("finished", False),
        )

    def finish(self) -> None:
        """Mark the run as finished in the run log."""
        replace(self, is_finished=True)._record()

    def unfinished(self) -> list[str]:
        """Return the names of the tables that this run hasn't published yet."""
        if self.is_finished:
            return []
        run_ids = {
            name: get_model_table(self.warehouse, name).properties.get("run_id")
            for name in BUILT_TABLES
        }
        return [name for name, run_id in run_ids.items() if run_id != self.run_id]

    def build(self, tables: Sequence[str] = BUILT_TABLES) -> list[str]:
        """Publish the pending tables among ``tables`` and return their names.

        Silver is always built first and written once; the gold tables are then built from it concurrently.
        """
        if self.is_incremental and not self.is_finished:
            raise ValueError(
                "The last refresh stopped while laying the tables out; repeat it (refresh --incremental)"
            )
        pending = [
            name for name in self.unfinished() if name in tables or name == SILVER_TABLE
        ]
        publish_views(self.warehouse)
        with scale_shuffle_partitions(
            self.warehouse.published("bronze", "bronze_orders")
        ), scratch_scope():
            if SILVER_TABLE in pending:
                self._publish(SILVER_TABLE)
            map_concurrently(
                self.warehouse.spark,
                self._publish,
                [name for name in pending if name != SILVER_TABLE],
            )
        if not self.is_finished and not self.unfinished():
            self.finish()
        return pending

    def _record(self) -> None:
        settings = {"as_of": self.rules.as_of.isoformat(), "cities": self.rules.cities}
        status = {"incremental": self.is_incremental, "finished": self.is_finished}
        _get_run_log(self.warehouse).append(
            {"run_id": self.run_id, **settings, **status}
        )

    def _publish(self, name: str) -> None:
        table = get_model_table(self.warehouse, name)
        table.replace(
            self._model(name), run_id=self.run_id, as_of=self.rules.as_of.isoformat()
        )

    def _model(self, name: str) -> DataFrame:
        if name == SILVER_TABLE:
            return clean_stored_orders(
                self.warehouse.published("bronze", "bronze_orders"), self.rules
            )
        orders = get_model_table(self.warehouse, SILVER_TABLE).read()
        if name == FACT_TABLE:
            return build_delivery_fact(orders)
        dimension = DIMENSIONS[name]
        return dimension.build(
            orders, self.warehouse.published("bronze", dimension.master_view)
        )


def build_inventory(
    warehouse: Warehouse, names: Iterable[str] = tuple(LAYER_BY_NAME)
) -> DataFrame:
    """Return the layer, kind, row count and control total of each published object, queried through the catalog."""
    return union_by_name(_measure_object(warehouse, name) for name in names)


def build_freshness_report(warehouse: Warehouse) -> DataFrame:
    """Return the ``as_of`` that each silver and gold table was built with, plus its row count and control total."""
    return union_by_name(
        _measure_object(warehouse, name).select(
            F.col("object_name").alias("table_name"),
            wall_clock(
                datetime.fromisoformat(
                    get_model_table(warehouse, name).properties["as_of"]
                )
            ).alias("as_of"),
            "row_count",
            "amount",
        )
        for name in BUILT_TABLES
    )


def _measure_object(warehouse: Warehouse, name: str) -> DataFrame:
    layer = LAYER_BY_NAME[name]
    is_view = (
        warehouse.spark.catalog.getTable(warehouse.catalog_name(layer, name)).tableType
        == "VIEW"
    )
    control_total = (
        money_sum(CONTROL_TOTALS[name])
        if name in CONTROL_TOTALS
        else F.lit(None).cast(MONEY_TOTAL)
    )
    return warehouse.published(layer, name).agg(
        F.lit(name).alias("object_name"),
        F.lit(layer).alias("layer"),
        F.lit("view" if is_view else "table").alias("kind"),
        F.count("*").alias("row_count"),
        control_total.alias("amount"),
    )


def _get_run_log(warehouse: Warehouse) -> JsonLog:
    return JsonLog(warehouse.spark, f"{warehouse.location}/refresh_runs")
