"""Input tables for report and model jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tiffin.plans.dimensions import DIMENSIONS, Dimension
from tiffin.plans.refresh import FACT_TABLE, SILVER_TABLE, get_model_table
from tiffin.settings import CleaningRules
from tiffin.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredTables:
    """Read access to a warehouse's current tables, along with the run's cleaning rules."""

    warehouse: Warehouse
    rules: CleaningRules

    @property
    def today(self) -> date:
        """The run's as-of date."""
        return self.rules.as_of.date()

    @property
    def orders(self) -> DataFrame:
        """The silver orders table."""
        return get_model_table(self.warehouse, SILVER_TABLE).read()

    @property
    def fact(self) -> DataFrame:
        """The delivery fact table."""
        return get_model_table(self.warehouse, FACT_TABLE).read()

    @property
    def raw_orders(self) -> DataFrame:
        """The order records in the raw layer."""
        return self.warehouse.table("raw", "raw_orders").read()

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        """The customer, rider and restaurant dimensions, keyed by role."""
        return {
            dimension.role: get_model_table(self.warehouse, name).read()
            for name, dimension in DIMENSIONS.items()
        }

    def master(self, role: str) -> DataFrame:
        """Read a role's master data from its dimension, since the raw table does not reflect updates."""
        return Dimension.master_rows(
            get_model_table(self.warehouse, f"dim_{role}").read()
        )
