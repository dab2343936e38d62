"""Helpers for iterative DataFrame algorithms."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tiffin.sources.scratch import materialize, release


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    num_iterations: int,
    store_every: int,
) -> DataFrame:
    """Apply ``step`` repeatedly and return the materialized final state.

    The state is also materialized every ``store_every`` iterations. This truncates the lineage and limits recomputation
    after an executor failure to that many iterations.
    """
    checkpoints = []
    for iteration in range(1, num_iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == num_iterations:
            state = materialize(state)
            release(*checkpoints)
            checkpoints = [state]
    return state
