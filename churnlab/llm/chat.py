"""Template-agnostic chat formatting with loss masks, using incremental black-box rendering.

The template renders the first turn, the first two turns, and so on. The text appended at each step
is the latest turn's span. If an output does not start with the previous output, the template has
rewritten history, for example by stripping reasoning from earlier responses.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from churnlab.llm.chat_templates import ChatTemplate, Turn
from churnlab.llm.corpus import select_rows_with_id, text_or_empty
from churnlab.llm.tasks import distribute_library
from churnlab.operators.frames import join_lookup
from churnlab.operators.ordering import with_row_numbers
from churnlab.sources.tables import materialize

TURNS_PER_SEGMENT = 128

# Number of context turns taken from the start of the conversation and from each side of a segment.
CONTEXT_TURNS = 2

_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "text_start": pa.int64(),
        "text_end": pa.int64(),
        "loss": pa.bool_(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "text": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first.startswith(second[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def _locate_text(
    template: ChatTemplate, turns: Sequence[Turn], index: int, rendered: str
) -> tuple[int, int]:
    """Return the span of a turn's text in ``rendered``, or an empty span if the template omits it.

    Renders the turn with two different placeholders and finds where the outputs differ.
    """
    rendered_a, rendered_b = (
        template.render(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "ab"
    )
    if rendered_a == rendered_b:
        return 0, 0
    start = _common_prefix_length(rendered_a, rendered_b)
    suffix_length = _common_prefix_length(
        rendered_a[start:][::-1], rendered_b[start:][::-1]
    )
    return start, max(start, len(rendered) - suffix_length)


def _find_turn_boundaries(
    rendered: str, text_ends: Sequence[int], suffixes: Sequence[str]
) -> list[int]:
    """Return the start offset of each turn, followed by the end offset of the last turn.

    A turn ends after the suffix it had when it was rendered as the latest turn. If the template has
    since changed that suffix, everything after the turn's text belongs to the next turn.
    """
    boundaries = [0]
    for text_end, suffix in zip(text_ends, suffixes, strict=True):
        offset = max(text_end, boundaries[-1])
        boundaries.append(
            offset + len(suffix) if rendered.startswith(suffix, offset) else offset
        )
    return [*boundaries[:-1], len(rendered)]


def render_incrementally(
    template: ChatTemplate,
    turns: Sequence[Turn],
    loss_roles: Collection[str],
    n_context: int = 0,
    n_following: int = 0,
) -> dict:
    """Render a conversation or segment and return ``text``, ``spans`` and ``rewrites_history``.

    The first ``n_context`` and last ``n_following`` turns are rendered as context but not returned.
    """
    turns = [Turn(role, template.escape(text)) for role, text in turns]
    rendered, text_spans, suffixes, rewrites_history = "", [], [], False
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        previous, rendered = rendered, template.render(prefix)
        rewrites_history |= not rendered.startswith(previous)
        text_start, text_end = _locate_text(template, prefix, index, rendered)
        text_spans.append((text_start, text_end))
        suffixes.append(rendered[text_end or len(previous) :])
    if rewrites_history:
        # Earlier offsets are stale, so recompute them against the final output.
        text_spans = [
            _locate_text(template, turns, index, rendered)
            for index in range(len(turns))
        ]

    boundaries = _find_turn_boundaries(
        rendered, [end for _, end in text_spans], suffixes
    )
    stop = len(turns) - n_following
    start = boundaries[n_context]
    end = boundaries[stop]
    if n_following:
        overlap_turns = (
            turns[:CONTEXT_TURNS] + turns[max(CONTEXT_TURNS, stop - CONTEXT_TURNS) :]
        )
        if not template.render(overlap_turns).endswith(rendered[end:]):
            raise ValueError(
                "this template needs whole conversations; raise turns_per_segment"
            )

    spans = []
    for index, (role, _) in enumerate(turns[n_context:stop], n_context):
        offsets = (
            max(pos - start, 0)
            for pos in (boundaries[index], boundaries[index + 1], *text_spans[index])
        )
        spans.append((role, *offsets, role in loss_roles))
    return {
        "text": rendered[start:end],
        "spans": spans,
        "rewrites_history": rewrites_history,
    }


def _render_segments(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    loss_roles: Collection[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            turns = [Turn(turn["role"], turn["text"]) for turn in row.pop("turns")]
            context_counts = row["n_context"], row["n_following"]
            row |= render_incrementally(template, turns, loss_roles, *context_counts)
        yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)


def _group_conversations(turns: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    segment_defaults = dict.fromkeys(["segment", "n_context", "n_following"], lit(0))
    return turns.groupBy("conv_id").agg(sorted_turns).withColumns(segment_defaults)


def _split_conversations(
    turns: DataFrame, sort_cols: Sequence[str], size: int
) -> DataFrame:
    """Split conversations into segments of ``size`` turns, replicating context turns into each."""
    numbered = with_row_numbers(turns, ["conv_id"], [col(name) for name in sort_cols])
    index = col("place") - 1
    turn_segment = floor(index / size)
    last_segment = floor((col("group_size") - 1) / size)
    min_segment = greatest(floor((index - CONTEXT_TURNS) / size), lit(0))
    max_segment = when(index < CONTEXT_TURNS, last_segment).otherwise(
        least(floor((index + CONTEXT_TURNS) / size), last_segment)
    )
    return (
        numbered.withColumn("segment", explode(sequence(min_segment, max_segment)))
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(struct("place", "role", "text"))).alias("turns"),
            count_if(turn_segment < col("segment")).alias("n_context"),
            count_if(turn_segment > col("segment")).alias("n_following"),
        )
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as training text with a span for each turn.

    Returns ``conv_id, segment, text, spans, rewrites_history, is_whole``. Span offsets are in code
    points: ``start`` and ``end`` cover the turn including its special tokens, and ``text_start``
    and ``text_end`` cover its content. The content contributes to the loss if ``loss`` is true.

    A conversation of up to ``turns_per_segment`` turns produces one row. Longer ones are split
    across tasks into numbered segments that concatenate to the full text. Each segment is rendered
    with the conversation's opening turns and two turns on either side as context. Every segment
    boundary is validated: a template that needs more history, such as one that numbers the turns,
    fails the job rather than producing incorrect text, and requires a larger ``turns_per_segment``.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns.
    """
    if turns_per_segment < CONTEXT_TURNS or turns_per_segment % 2:
        raise ValueError(
            "segments need an even number of turns, so that roles keep alternating"
        )
    distribute_library(conversations.sparkSession)
    turns = select_rows_with_id(
        conversations,
        "conv_id",
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = turns.columns[1:]
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.where(col("count") > turns_per_segment).select("conv_id")
    )
    render_partition = partial(
        _render_segments, template=template, loss_roles=frozenset(loss_roles)
    )

    def render(segments: DataFrame, is_whole: bool) -> DataFrame:
        rendered = segments.mapInArrow(
            render_partition, from_arrow_schema(_SEGMENT_SCHEMA)
        )
        return rendered.withColumn("is_whole", lit(is_whole))

    if long_conv_ids.isEmpty():
        return render(_group_conversations(turns, sort_cols), True)
    whole_chats = _group_conversations(
        join_lookup(turns, long_conv_ids, ["conv_id"], "left_anti"), sort_cols
    )
    split_chats = _split_conversations(
        join_lookup(turns, long_conv_ids, ["conv_id"]), sort_cols, turns_per_segment
    )
    return render(whole_chats, True).unionByName(render(split_chats, False))
