"""Chat formatting: merge event logs into final messages and render them with a loss mask.

Each event has a ``conv_id``, the ``turn`` it applies to, a log sequence number ``seq``, a ``kind``, a ``role`` and a
``text``. The event kinds are:

- ``message`` starts a message.
- ``delta`` appends streamed text to the turn's latest message.
- ``edit`` and ``regenerate`` replace that message's text, and may be followed by more deltas.
- ``delete`` removes that message.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugehouse.llm.frames import split_by_bitmap

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_LAST_BLOCK = (1 << 63) - 1
_BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    r"""Insert an extra backslash between ``<`` and ``|`` so the text cannot contain or form a control token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a rendered part."""
    for turn in formatted.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        yield unquote(role), unescape(text)


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed ``conv_id, turn, role, text`` rows to one ``message`` event each, with a null ``seq``."""
    seq = F.lit(None).cast("bigint").alias("seq")
    kind = F.lit("message").alias("kind")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    block_turns: int = 256,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation as rows of ``conv_id, block, part, text, loss_spans``.

    Concatenating ``text`` in ``block`` and ``part`` order gives the full conversation. Most fit in one row. Very long
    ones are partitioned into blocks of ``block_turns`` turns, and a row ends after the turn at which it reaches
    ``part_chars``. ``loss_spans`` are the code point ranges in ``text`` of the messages from ``loss_role``.

    Events are applied in order of ``turn`` and ``seq`` (nulls last), then role and text. A null role or text is treated
    as empty, and a null kind as ``message``. Unknown kinds are ignored. An update to a turn with no message creates
    one. Identical events with a ``seq`` are deduplicated as redeliveries; those without one are all applied. Null
    conversation ids form their own group. Conversations with no remaining messages are omitted, and empty input
    produces empty output.
    """
    normalised = events.select(
        F.col("conv_id").cast("bigint"),
        _block_index(block_turns).alias("block"),
        F.col("turn").cast("bigint"),
        F.col("seq").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for (conv_id, block), block_events in groupby(
            iter_rows(batches), itemgetter(0, 1)
        ):
            turns = groupby(block_events, itemgetter(2))
            messages = (
                message
                for _, group in turns
                for message in _merge_turn_events(event[3:] for event in group)
            )
            for part, (text, spans) in enumerate(
                _render(messages, loss_role, part_chars)
            ):
                buffer.append(
                    {
                        "conv_id": conv_id,
                        "block": block,
                        "part": part,
                        "text": text,
                        "loss_spans": spans,
                    }
                )
                if (n_chars := n_chars + len(text)) >= _BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, _PARTS_SCHEMA)
                    buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _PARTS_SCHEMA)

    ordered = normalised.repartition("conv_id", "block").sortWithinPartitions(
        *map(F.asc_nulls_last, normalised.columns)
    )
    return ordered.mapInArrow(render_partition, from_arrow_schema(_PARTS_SCHEMA))


def format_conversations_sorted(
    events: DataFrame, block_turns: int = 256, **kwargs
) -> DataFrame:
    """Run `format_conversations`, keeping each conversation's rows contiguous and sorted within one partition.

    Useful for writers or checksums that stream each conversation. Conversations that fit in their first block already
    have this layout, so only the others are shuffled a second time.
    """
    log = events.select("conv_id", "turn", "seq", "kind", "role", "text")
    splits = split_by_bitmap(
        log,
        F.col("conv_id"),
        log.where(_block_index(block_turns) != 0).select("conv_id"),
    )
    multi_block, single_block = (
        format_conversations(df, block_turns=block_turns, **kwargs) for df in splits
    )
    return single_block.union(
        multi_block.repartition("conv_id").sortWithinPartitions(
            "conv_id", "block", "part"
        )
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _block_index(block_turns: int) -> Column:
    return F.coalesce(
        F.floor(F.col("turn").cast("bigint") / block_turns), F.lit(_LAST_BLOCK)
    )


def _merge_turn_events(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Apply one turn's events and yield the role and final text of each message."""
    current_role = ""
    fragments = None
    prev_event = None
    for event in events:
        seq, role, text, kind = event
        if event == prev_event and seq is not None:
            continue
        prev_event = event
        if kind == "message":
            if fragments is not None:
                yield current_role, "".join(fragments)
            current_role, fragments = role, [text]
        elif kind == "delta" and fragments is not None:
            fragments.append(text)
        elif kind in ("delta", "edit", "regenerate"):
            current_role = role or current_role
            fragments = [text]
        elif kind == "delete":
            fragments = None
    if fragments is not None:
        yield current_role, "".join(fragments)


def _render(
    messages: Iterable[tuple[str, str]], loss_role: str, part_chars: int
) -> Iterator[tuple[str, list]]:
    fragments, spans, offset = [], [], 0
    for role, text in messages:
        header = f"{TURN_START}{quote(role, safe='')}\n"
        body = escape(text)
        footer = f"{TURN_END}\n"
        if role == loss_role:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        fragments += header, body, footer
        if (offset := offset + len(header) + len(body) + len(footer)) >= part_chars:
            yield "".join(fragments), spans
            fragments, spans, offset = [], [], 0
    if fragments:
        yield "".join(fragments), spans
