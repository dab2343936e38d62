"""Named streaming queries.

Each takes a session and an input directory, replays the stored feed through one job, and returns the job's persisted
output. The replay runs as a real streaming query that is stopped and restarted between waves of input. The warehouse
is created in a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.bronze import attach_raw_tables
from tiffin.plans.dimensions import DIMENSIONS
from tiffin.plans.refresh import RefreshRun
from tiffin.settings import FEED_RULES, HISTORY_RULES
from tiffin.sources.inputs import read_input
from tiffin.sources.warehouse import Warehouse
from tiffin.streaming.alerts import QualityAlerts
from tiffin.streaming.enrichment import EnrichOrders
from tiffin.streaming.orders import FactUpsert, HourlyCityOrders, RiderDimension
from tiffin.streaming.retries import RetryMatches
from tiffin.streaming.shifts import RiderShifts
