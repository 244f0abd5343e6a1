r"""Build training text from a chat service's event log.

Each log row is ``(conv_id, turn, message_id, seq, kind, role, text)``. Messages are ordered by
``turn``, then ``message_id``, and each message's events are applied in ``seq`` order:

    message      creates the message with its role and initial text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the text and starts again
    delete       deletes the message; later deltas are dropped until a new text restores it

Final messages are rendered as ``<|im_start|>role\ntext<|im_end|>\n``. In message text, ``<|`` is
escaped as ``<\|``, and already escaped forms gain one more backslash; roles are percent-encoded.
This prevents a message from injecting a turn and lets ``parse_chat`` recover every message exactly.
"""

import re
from collections import namedtuple
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatledger.llm.tasks import (
    BLOCK_BYTES,
    rows_to_batches,
    batches_to_rows,
    batch_by_weight,
)
from flatledger.operators.skew import join_lookup
from flatledger.sources.scratch import materialize_narrow

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
# Longer conversations are split into parts of this many turns and replayed in parallel.
TURNS_PER_PART = 64

_Event = namedtuple("_Event", "conv_id part turn message_id seq kind role text")
_FORMATTED_SCHEMA = "part long, piece long, text string, loss_spans array<struct<start: long, end: long>>"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
    piece_chars: int = BLOCK_BYTES,
) -> DataFrame:
    """Replay events and render the final messages as ``conv_id, part, piece, text, loss_spans``.

    Concatenating rows in ``part, piece`` order reconstructs a conversation. A piece ends with the
    message that brings it to ``piece_chars``, which bounds memory even if many messages share a
    turn. ``loss_spans`` holds the code point ranges of ``trained_role`` message bodies in ``text``,
    excluding turn markers.

    Duplicate events are applied once, and unknown kinds are ignored. Ties on ``seq`` are broken by
    ``EVENT_KINDS`` order, then role and text. Null turns, ids and sequence numbers sort last, and
    rows with a null ``conv_id`` form one conversation. Null text is treated as empty. A message
    takes its last non-null role, or an empty one. Nothing is truncated. An empty log or a
    conversation with no final messages produces no rows. Other columns are ignored.
    """
    kind_index = array_position(lit(list(EVENT_KINDS)), col("kind")) - 1
    valid_events = events.where(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        expr(f"turn DIV {part_turns:d} AS part"),
        "turn",
        "message_id",
        "seq",
        kind_index.alias("kind"),
        *(
            make_valid_utf8(col(name).cast("string")).alias(name)
            for name in ("role", "text")
        ),
    )
    schema = StructType(
        [valid_events.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        event_rows = map(_Event._make, batches_to_rows(batches))
        for key, part_events in groupby(event_rows, attrgetter("conv_id", "part")):
            messages = (
                _replay_message_events(group)
                for _, group in groupby(part_events, attrgetter("turn", "message_id"))
            )
            for piece, piece_messages in enumerate(
                batch_by_weight(filter(None, messages), _rendered_length, piece_chars)
            ):
                yield *key, piece, *render_chat(piece_messages, trained_role)

    sorted_events = valid_events.repartition("conv_id", "part").sortWithinPartitions(
        *map(asc_nulls_last, valid_events.columns)
    )
    return sorted_events.mapInArrow(
        lambda batches: rows_to_batches(render_parts(batches), arrow_schema), schema
    )


def split_by_length(
    events: DataFrame, part_turns: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Split events into conversations that fit entirely in part 0 and all other conversations.

    The split reads only ``conv_id`` and ``turn``. A null turn counts as outside part 0.
    """
    join_key = struct("conv_id").alias("key")
    overflow_events = events.where(f"NOT turn DIV {part_turns:d} <=> 0")
    long_conv_keys = materialize_narrow(overflow_events.select(join_key).distinct())
    keyed_events = events.select(join_key, struct("*").alias("event"))
    return tuple(
        join_lookup(keyed_events, long_conv_keys, ["key"], how).select("event.*")
        for how in ("left_anti", "left_semi")
    )


def render_chat(
    messages: Iterable[tuple[str, str]], trained_role: str = "assistant"
) -> tuple[str, list[tuple[int, int]]]:
    """Render ``(role, text)`` messages, returning the chat text and its loss spans."""
    turns, loss_spans, offset = [], [], 0
    for role, text in messages:
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        if role == trained_role:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(header + body + TURN_END)
        offset += len(turns[-1])
    return "".join(turns), loss_spans


def parse_chat(text: str) -> list[tuple[str, str]]:
    """Parse rendered chat text back into ``(role, text)`` messages."""
    return [
        (unquote(role), unescape(body)) for role, body in _TURN_PATTERN.findall(text)
    ]


def escape(text: str) -> str:
    """Escape every sequence that could start a special token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _rendered_length(message: tuple[str, str]) -> int:
    """Return the length of a rendered message in characters, ignoring escaping."""
    return sum(map(len, (TURN_START, *message, "\n", TURN_END)))


def _replay_message_events(events: Iterable[_Event]) -> tuple[str, str] | None:
    """Return a message's final role and text, or ``None`` if it was deleted."""
    role, fragments = "", []
    for event, _ in groupby(events):
        role = role if event.role is None else event.role
        if EVENT_KINDS[event.kind] == "delete":
            fragments = None
        elif EVENT_KINDS[event.kind] != "delta":
            fragments = [event.text or ""]
        elif fragments is not None:
            fragments.append(event.text or "")
    return None if fragments is None else (role, "".join(fragments))
