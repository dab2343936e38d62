"""Business constants and runtime settings for order cleaning."""

from dataclasses import dataclass, field
from datetime import date, datetime

# The cities in the delivery service area.
SERVICE_CITIES = (
    "Davao",
    "Cebu",
    "Manila",
    "Quezon City",
    "Iloilo",
    "Cagayan de Oro",
    "Zamboanga",
    "Bacolod",
)
UNKNOWN_CITY = "Unknown"

# Delivery statuses, spelt as the ordering system records them.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
FAILED = "Failed Delivery"
RETURNED = "Returned to Rider"
STATUSES = (DELIVERED, CANCELLED, FAILED, RETURNED)


@dataclass(frozen=True)
class CleaningRules:
    """Validation settings for a pipeline run.

    Attributes:
        as_of: Wall-clock time of the run. Orders dated after it are excluded. It is fixed at construction,
            so every table in a run uses the same cutoff.
        cities: The service area. Any other city becomes ``Unknown``; order and case of the list don't matter.
    """

    as_of: datetime = field(default_factory=datetime.now)
    cities: tuple[str, ...] = SERVICE_CITIES


# Defaults for the named queries: the export time of the order history, the end of the subsequent feed, and the
# date from which orders are held out of model training.
HISTORY_RULES = CleaningRules(as_of=datetime(2025, 1, 1))
FEED_RULES = CleaningRules(as_of=datetime(2025, 2, 1))
TRAINING_CUTOFF = date(2024, 10, 1)
