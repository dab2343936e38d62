"""Detection of hot keys with too many rows for one task, such as a restaurant chain, guest account or placeholder id.

Detection uses a sample, like Spark's own range partitioning. The result only affects how the work is partitioned;
every row is processed either way.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.sizes import estimate_size_bytes, is_broadcastable
from tiffin.session import task_count

# A key is hot above 1 / SPLITS_PER_TASK of the average task load. Splits of that size balance out when hashed to tasks.
SPLITS_PER_TASK = 8

# Target sample size in bytes, and the lower bound on the sampling fraction.
_SAMPLE_BYTES = 1024 * 1024
_MIN_SAMPLE_FRACTION = 0.01

# Sample counts below this may be sampling noise.
_MIN_SAMPLE_COUNT = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot keys detected for a set of key columns.

    Keys are identified by hash, which handles null and composite keys. A collision only causes an unnecessary split.

    Attributes:
        key_hash: SQL expression for the key hash.
        by_pieces: The hashes of the hot keys, grouped by their number of splits, which is a power of two.
    """

    key_hash: str
    by_pieces: dict[int, list[int]]

    def pieces(self) -> Column:
        """Return the number of splits for each row's key, or 1 if the key is not hot."""
        branches = (
            f"WHEN {self.key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_splits}"
            for num_splits, hashes in self.by_pieces.items()
        )
        return F.expr(f"CASE {' '.join(branches)} ELSE 1 END")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with hot keys and the remaining rows."""
        return df.filter(self.pieces() > 1), df.filter(self.pieces() == 1)


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys | None]:
    """Return the hot keys, or None, for each set of key columns in one pass. Broadcastable DataFrames are skipped.

    The data collected to the driver is bounded by the task count, which limits how many keys can each fill a split.
    """
    if not key_sets or is_broadcastable(df):
        return [None] * len(key_sets)
    hash_exprs = [
        f"xxhash64({', '.join(f'`{key}`' for key in keys)})" for keys in key_sets
    ]
    total_splits = task_count(df.sparkSession) * SPLITS_PER_TASK
    fraction = min(
        max(_SAMPLE_BYTES / max(estimate_size_bytes(df), 1), _MIN_SAMPLE_FRACTION), 1.0
    )
    # The constant is a sentinel key shared by every row, so its count is the sample size.
    top_keys = (
        df.sample(fraction, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(hash_exprs)}, 0L)) AS (key_set, hash)"
        )
        .groupBy("key_set", "hash")
        .count()
        .filter(f"count >= {_MIN_SAMPLE_COUNT}")
        .orderBy(F.desc("count"))
        .take(total_splits * len(key_sets) + 1)
    )
    hot_hashes = defaultdict(lambda: defaultdict(list))
    for key_set, hash_value, count in top_keys:
        num_splits = count * total_splits / top_keys[0]["count"]
        if num_splits > 1:
            hot_hashes[key_set][2 ** math.ceil(math.log2(num_splits))].append(
                hash_value
            )
    return [
        HotKeys(key_hash, hot_hashes[i]) if hot_hashes[i] else None
        for i, key_hash in enumerate(hash_exprs)
    ]
