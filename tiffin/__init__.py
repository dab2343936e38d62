"""Tiffin: a Spark data warehouse for a food delivery service.

It ingests raw orders and master data, cleans and models them as a star schema, keeps the tables current through batch
and streaming loads, and supports reporting, graph analytics and prediction.
"""

from tiffin.settings import CleaningRules
from tiffin.sources.warehouse import Warehouse

__all__ = ["CleaningRules", "Warehouse"]
