"""Format conversations for training and compute loss masks with any chat template.

The template is treated as an opaque function from messages to text. Each conversation prefix is
rendered, and the text appended since the previous prefix is the new turn's span. The message text
is located by rendering twice more with different placeholders and diffing the results.

If a rendering does not start with the previous one, the template rewrites history, for example by
dropping the reasoning from earlier answers. This is reported in ``rewrites_history``, and message
texts are then located in the final rendering so that the mask matches the actual output.
"""

import os
import sys
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from pedalpost.llm.batches import Batches, map_batches
from pedalpost.llm.chat_template import Message, render_turns
from pedalpost.llm.corpus import select_and_cast
from pedalpost.operators.ordered import number_rows_with_duplicates
from pedalpost.workspace import materialize

Template = Callable[[Sequence[Message]], str]

# Context turns rendered on each side of a segment. An even count preserves role alternation.
_CONTEXT_TURNS = 2

_RESULT_SCHEMA = """
    conv_id bigint, segment bigint, text string, rewrites_history boolean,
    turns array<struct<role: string, start: int, text_start: int, text_end: int, end: int>>,
    loss_spans array<array<int>>
"""


class TurnSpan(NamedTuple):
    """Offsets of a turn and its message text in the rendered output, in code points."""

    role: str
    start: int
    text_start: int
    text_end: int
    end: int


def format_conversations(
    turns: DataFrame,
    template: Template = render_turns,
    trained_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
    is_local: bool = False,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows into ``text`` with ``turns`` and ``loss_spans``.

    ``loss_spans`` holds the ``[start, end]`` offsets of message texts from ``trained_roles``. Each
    conversation yields one row, flagged ``is_whole``, unless it exceeds ``segment_turns`` turns and
    the template is local. In that case each ``segment`` is rendered independently, and the segments
    concatenate to the full output. The default template is local; set ``is_local`` for a custom one
    that neither counts turns nor looks more than two turns back or ahead.

    Null roles and texts are treated as empty. Null turn numbers sort last, with ties broken by role
    and text. Duplicate rows are separate turns. Rows with a null conv_id form one conversation.
    """
    if segment_turns < _CONTEXT_TURNS:
        raise ValueError(f"a segment needs at least {_CONTEXT_TURNS} turns")
    if not (is_local or template is render_turns):
        # Disable segmentation, since an unknown template may need unbounded context.
        segment_turns = sys.maxsize
    schema = to_arrow_schema(DataType.fromDDL(_RESULT_SCHEMA))

    def format_row(row: dict) -> dict:
        messages = [Message(turn["role"], turn["text"]) for turn in row["turns"]]
        first_turn = _CONTEXT_TURNS if row["segment"] else 0
        output_slice = slice(first_turn, first_turn + segment_turns)
        text, spans, rewrites = locate_turns(template, messages, output_slice)
        loss_spans = [
            [span.text_start, span.text_end]
            for span in spans
            if span.role in trained_roles
        ]
        return dict(
            row,
            text=text,
            rewrites_history=rewrites,
            turns=spans,
            loss_spans=loss_spans,
        )

    def render(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [format_row(row) for row in batch.to_pylist()], schema
            )

    # Use two branches so that a filter on is_whole can prune the unused one.
    short_df, long_df = (
        map_batches(df, render, _RESULT_SCHEMA)
        for df in _segment_conversations(turns, segment_turns)
    )
    whole_df = short_df.withColumn("is_whole", F.lit(True))
    return whole_df.union(long_df.withColumn("is_whole", F.lit(False)))


def locate_turns(
    template: Template, messages: list[Message], output_slice: slice = slice(None)
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered text, the turn spans, and whether the template rewrote history.

    Messages outside ``output_slice`` are used only as context. The spans cover the output with no
    gaps or overlaps. Message text that the template omits gets an empty span.
    """
    rendered = ""
    spans = []
    suffixes = []
    rewrites = False
    for index, message in enumerate(messages):
        prefix, previous = messages[: index + 1], rendered
        rendered = template(prefix)
        rewrites = rewrites or not rendered.startswith(previous)
        start, end = (
            _find_text_span(template, prefix, index, rendered) or [len(rendered)] * 2
        )
        spans.append(TurnSpan(message.role, len(previous), start, end, len(rendered)))
        suffixes.append(rendered[end:])
    selected = (
        _realign_turn_spans(template, messages, rendered, suffixes)
        if rewrites
        else spans
    )[output_slice]
    output_start, output_end = (
        (selected[0].start, selected[-1].end) if selected else (0, 0)
    )
    shifted = [
        TurnSpan(role, *(pos - output_start for pos in positions))
        for role, *positions in selected
    ]
    return rendered[output_start:output_end], shifted, rewrites


def _realign_turn_spans(
    template: Template, messages: list[Message], rendered: str, suffixes: list[str]
) -> list[TurnSpan]:
    """Locate turns in the final rendering, including what remains of each original suffix."""
    spans, turn_start = [], 0
    for index, (message, suffix) in enumerate(zip(messages, suffixes)):
        if text_span := _find_text_span(template, messages, index, rendered):
            start, end = text_span
            turn_end = end + _common_prefix_length(
                [suffix, rendered[end : end + len(suffix)]]
            )
        else:
            start = end = turn_end = turn_start
        spans.append(TurnSpan(message.role, turn_start, start, end, turn_end))
        turn_start = turn_end
    return [*spans[:-1], spans[-1]._replace(end=len(rendered))]


def _find_text_span(
    template: Template, messages: list[Message], index: int, rendered: str
) -> tuple[int, int] | None:
    """Return the span of ``rendered`` that depends on the text of ``messages[index]``, if any."""
    before = messages[:index]
    role = messages[index].role
    after = messages[index + 1 :]
    variants = [
        rendered,
        *(template([*before, Message(role, text), *after]) for text in "ab"),
    ]
    if min(variants) == max(variants):
        return None
    start = _common_prefix_length(variants)
    return start, len(rendered) - _common_prefix_length(
        [variant[start:][::-1] for variant in variants]
    )


def _common_prefix_length(strings: list[str], stride: int = 256) -> int:
    """Return the length of the common prefix, comparing ``stride`` characters at a time."""
    low, high, start = min(strings), max(strings), 0
    while start + stride <= len(low) and high.startswith(
        low[start : start + stride], start
    ):
        start += stride
    return start + len(
        os.path.commonprefix([low[start:][:stride], high[start:][:stride]])
    )


def _segment_conversations(turns: DataFrame, segment_turns: int) -> list[DataFrame]:
    """Return separate ``conv_id, segment, turns`` DataFrames for short and long conversations.

    Each segment's ``turns`` includes the context turns on both sides.
    """
    turns_df = select_and_cast(
        turns, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    turns_df = turns_df.fillna("", ["role", "text"]).withColumn(
        "is_unnumbered", F.isnull("turn")
    )
    sort_cols = ["is_unnumbered", "turn", "role", "text"]

    turn_counts = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize(turn_counts.where(F.col("count") > segment_turns))
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df = turns_df.join(long_ids, join_cond, "left_anti").withColumn(
        "segment", F.lit(0)
    )

    row_num = F.col("number")
    bounds = F.greatest(row_num - _CONTEXT_TURNS, F.lit(1)), F.least(
        row_num + _CONTEXT_TURNS, "count"
    )
    segment_ids = F.sequence(
        *(F.floor((bound - 1) / segment_turns) for bound in bounds)
    )
    numbered_df = number_rows_with_duplicates(
        turns_df.join(long_ids, join_cond), ["conv_id"], sort_cols, "number"
    )
    long_df = numbered_df.select(
        *turns_df.columns, F.explode(segment_ids).alias("segment")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    return [
        df.groupBy("conv_id", "segment").agg(sorted_turns) for df in (short_df, long_df)
    ]
