"""Format conversations as training windows within a token budget.

A window contains whole turns: the conversation's system turn, a short overlap of history, and as many new turns as fit.
The loss mask covers only the new assistant responses, so each is trained on once.

No task holds more than one *segment* of a conversation in memory at a time. Very long conversations are numbered using
range slices and split into segments, each of which receives a copy of its system turn and history.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.batches import iter_chunk_slices
from tiffin.llm.chat_template import ASSISTANT, SYSTEM, render
from tiffin.llm.corpus import sanitize_text
from tiffin.llm.tokens import Vocabulary
from tiffin.operators.joins import salted_join
from tiffin.operators.ranking import with_running_total
from tiffin.operators.rows import ascending_nulls_last, union_by_name
from tiffin.operators.slices import SLICE_COLUMN, with_range_slices
from tiffin.sources.scratch import materialize

_WINDOWS_PER_BATCH = 256
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "new_turns": pa.int32(),
        "repeated_turns": pa.int32(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        tokens: Maximum number of tokens, including template delimiters.
        history_turns: Maximum number of earlier turns repeated as context, excluding the system turn.
        history_tokens: Maximum number of tokens in those history turns.
        segment_turns: Turns per segment. A new window starts at every segment boundary.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 768
    segment_turns: int = 1024

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "tokens must be at least 1, and history_turns from 0 to less than segment_turns"
            )

    def spans(
        self, turn_tokens: Sequence[int], has_system: bool, start: int
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of the repeated turns and the new turns of each window, beginning at turn ``start``."""
        prefix_sums = list(accumulate(turn_tokens, initial=0))
        while start < len(turn_tokens):
            retained = [0] if has_system and start else []
            available_tokens = self.tokens - prefix_sums[len(retained)]
            history_budget = min(
                self.history_tokens, available_tokens - turn_tokens[start]
            )
            earliest = max(start - self.history_turns, len(retained))
            history_start = bisect_left(
                prefix_sums, prefix_sums[start] - history_budget, earliest, start
            )
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
                start + 1,
            )
            yield [*retained, *range(history_start, start)], range(start, end)
            start = end


# A turn's purpose in a segment: copied system turn, copied history, or new turn. The first sort key within a segment.
_RETAINED, _HISTORY, _OWN = range(3)


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int
    purpose: int
    role: str
    parts: tuple[str, str, str]
    tokens: int


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Return one row per training window. ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``.

    The output columns are ``conv_id``, ``first_turn`` (zero-based index of the first new turn), the counts
    ``new_turns`` and ``repeated_turns`` (repeated turns come first), ``n_tokens``, ``over_budget``, ``text``, and
    ``loss_spans`` (``start`` and ``end`` as code point offsets into the text).

    Only a first turn with the system role counts as the system turn. A turn that doesn't fit alongside it is never
    truncated or dropped: it gets its own window, flagged ``over_budget``. A null text or role is treated as empty. Rows
    are ordered by ``turn`` with nulls last, then by role and text, and duplicate rows are kept as separate turns. Rows
    with a null id form one conversation.

    Other columns are ignored, and empty input produces no windows. The windows of a segment are contiguous and in
    order in the output.
    """
    sanitized = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    return (
        _assign_segments(sanitized, budget)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "purpose", *_turn_order())
        .mapInArrow(
            partial(_format_batches, vocabulary, budget),
            from_arrow_schema(_WINDOW_SCHEMA),
        )
    )


def split_by_length(
    turns: DataFrame, budget: WindowBudget = WindowBudget()
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into single-segment conversations and longer ones. The second result is None if none is longer."""
    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > budget.segment_turns)
        .drop("count")
    )
    if long_ids.isEmpty():
        return turns, None
    short, long = (
        salted_join(turns, long_ids, "conv_id", how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    return short, long


def _turn_order() -> list[Column]:
    return ascending_nulls_last(["turn", "role", "text"])


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``segment`` and ``purpose``, and copy system and history turns into the later segments that need them."""
    size = budget.segment_turns
    unsplit = turns.withColumns(
        {"segment": F.lit(0).cast("long"), "purpose": F.lit(_OWN)}
    )
    short, long = split_by_length(unsplit, budget)
    if long is None:
        return short
    sliced = with_range_slices(long, ["conv_id", *_turn_order()])
    numbered = with_running_total(
        sliced, ["conv_id"], _turn_order(), F.col(SLICE_COLUMN), F.lit(1), "position"
    )
    segmented = materialize(
        numbered.withColumn("segment", F.expr(f"(position - 1) DIV {size}"))
    )
    history = segmented.withColumns(
        {"segment": F.col("segment") + 1, "purpose": F.lit(_HISTORY)}
    ).where(
        f"position > segment * {size} - {budget.history_turns} AND position_overall > segment * {size}"
    )
    later_segments = segmented.where(
        f"segment > 0 AND position = segment * {size} + 1"
    ).select("conv_id", "segment")
    system = segmented.where(
        (F.col("position") == 1) & (F.col("role") == SYSTEM)
    ).withColumn("purpose", F.lit(_RETAINED))
    retained = salted_join(
        later_segments, system.drop("segment"), "conv_id", "inner", null_safe=True
    )
    return union_by_name([short, segmented, history, retained]).select(unsplit.columns)


def _format_batches(
    vocabulary: Vocabulary, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = groupby(
        _render_turns(vocabulary, batches), lambda turn: (turn.conv_id, turn.segment)
    )
    windows = (
        window for _, turns in segments for window in _windows(list(turns), budget)
    )
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(window_batch, _WINDOW_SCHEMA)


def _render_turns(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Turn]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            chunk = batch[chunk_slice].to_pydict()
            parts = list(map(render, chunk["role"], chunk["text"]))
            tokens = vocabulary.count(
                pa.array(map("".join, parts), pa.string())
            ).tolist()
            yield from map(
                _Turn,
                chunk["conv_id"],
                chunk["segment"],
                chunk["purpose"],
                chunk["role"],
                parts,
                tokens,
            )


def _windows(turns: list[_Turn], budget: WindowBudget) -> Iterator[dict]:
    turn_tokens = [turn.tokens for turn in turns]
    context_count = sum(turn.purpose != _OWN for turn in turns)
    has_system = turns[0].role == SYSTEM and turns[0].purpose != _HISTORY
    for repeated, new in budget.spans(turn_tokens, has_system, context_count):
        text, loss_spans = "", []
        for index in (*repeated, *new):
            opening, body, closing = turns[index].parts
            if index in new and turns[index].role == ASSISTANT:
                start = len(text) + len(opening)
                loss_spans.append({"start": start, "end": start + len(body)})
            text += opening + body + closing
        n_tokens = sum(turn_tokens[index] for index in (*repeated, *new))
        yield {
            "conv_id": turns[0].conv_id,
            "first_turn": turns[0].segment * budget.segment_turns
            + new.start
            - context_count,
            "new_turns": len(new),
            "repeated_turns": len(repeated),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            "text": text,
            "loss_spans": loss_spans,
        }
