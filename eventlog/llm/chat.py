"""Chat formatting from event logs.

A conversation's log is partitioned by conversation and sorted; one pass folds
streamed deltas, edits and regenerations into final messages and renders each
with a template that marks turns and the text to learn from.  The pass holds
one message at a time, however long the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>\n"
ROWS = 2000
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
MESSAGES = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
                      ("loss_start", pa.int64()), ("loss_end", pa.int64())])
MESSAGE_COLUMNS = "conv_id bigint, position bigint, formatted string, loss_start bigint, loss_end bigint"


def escape(text: str) -> str:
    """No ``<|`` is left: each gets a backslash in between, one more than it had."""
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted message, and where in it the text to learn from begins
    and ends (nowhere but in assistant messages)."""
    head = START + escape(role).replace("\n", "<|nl|>") + "\n"
    text = escape(text)
    end = len(head) + len(text) if role == "assistant" else len(head)
    return head + text + END, len(head), end


def parse(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted message."""
    role, text = formatted[len(START) : -len(END)].split("\n", 1)
    return unescape(role.replace("<|nl|>", "\n")), unescape(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in some], schema)
            some = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in some], schema)


def _fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages ``(conv_id, role, text)`` of sorted events."""
    at, role, parts = None, "", []
    for conv_id, turn, _, kind, new_role, text in events:
        if kind == "message" or at != (conv_id, turn):
            if at is not None:
                yield at[0], role, "".join(parts)
            at, role, parts = (conv_id, turn), new_role or "", []
        if kind in ("edit", "regenerate"):
            parts = []
        parts.append(text or "")
    if at is not None:
        yield at[0], role, "".join(parts)


def _render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rendered() -> Iterator[tuple]:
        last, position = object(), 0
        for conv_id, role, text in _fold(_rows(batches)):
            position = position + 1 if conv_id == last else 0
            last = conv_id
            yield conv_id, position, *render(role, text)

    return _batches(rendered(), MESSAGES)


def format_conversations(events: DataFrame) -> DataFrame:
    """Formatted messages, one per row: ``conv_id``, ``position`` (from 0),
    ``formatted``, and ``loss_start`` to ``loss_end``, the characters of it to
    learn from.  A conversation's text is its rows put together in order.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and
    ``text``.  By ``turn``, then ``seq``, a ``message`` begins a message, a
    ``delta`` adds to it, an ``edit`` or ``regenerate`` replaces what it says
    so far.  Null texts and roles are empty; events without ``conv_id`` are
    one conversation; repeated messages stay.
    """
    columns = ["conv_id", "turn", "seq", "kind", "role", "text"]
    events = events.select(events["conv_id"].cast("bigint"), *columns[1:])
    return events.repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(_render_all, MESSAGE_COLUMNS)


SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed() -> Iterator[tuple]:
        at = None
        for conv_id, position, formatted, low, high in _rows(batches):
            if position == 0:
                if at is not None:
                    yield at, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                at, n, turns, loss_chars, loss, chars = (conv_id,), 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            role, text = parse(formatted)
            learned = unescape(formatted[low:high])
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(formatted)
        if at is not None:
            yield at, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return _batches(((row[0][0], *row[1:]) for row in summed()), SUMMARY)


def summarise_formatted(messages: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, digest of
    all roles and texts, and length and digest of the text to learn from."""
    ordered = messages.select(*MESSAGES.names).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_summaries, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                          "loss_sha256 string, formatted_chars bigint")
