"""Deterministic pseudorandom column expressions.

``rand(seed)`` depends on how rows are partitioned. These expressions hash the seed, a salt and the row key instead,
so values are stable across repartitioning and task retries, and different salts produce independent values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_STEPS = 2**53


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates reproducible random columns for rows identified by ``key``."""

    seed: int
    key: Column

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.key),
                F.lit(high - low + 1),
            )
            + low
        )

    def fraction(self, salt: str) -> Column:
        """Sample a double uniformly from ``[0, 1)``."""
        return self.integer(salt, 0, _UNIT_STEPS - 1) / _UNIT_STEPS

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Sample a monetary amount uniformly from ``low`` to ``high``, in increments of one cent."""
        return self.integer(salt, low * 100, high * 100).cast("decimal(18,0)") / 100

    def one_of(self, salt: str, options: Sequence) -> Column:
        """Sample one of ``options`` with equal probability."""
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.integer(salt, 1, sum(weights.values()))
        cumulative_weights = accumulate(weights.values())
        return F.coalesce(
            *(
                F.when(sample <= bound, option)
                for option, bound in zip(weights, cumulative_weights)
            )
        )
