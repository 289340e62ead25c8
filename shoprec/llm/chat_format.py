"""Format conversations as training text with a loss mask.

A template says how turns are marked, which role may follow which, and which
roles' texts are learned. A finite-state machine whose state is the last role
checks the order of turns while the conversation is written as segments. Control
strings inside texts are escaped, so that the formatted text can be read back
exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Template(NamedTuple):
    """Control strings start with `<|`; texts never contain that after escaping."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: The roles that may follow each role; "" stands for the start of the conversation.
    follows: dict[str, tuple[str, ...]] = {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }


CHAT = Template()

_SEGMENTS = "conv_id bigint, position bigint, segment string, loss boolean, in_order boolean"


def escape(text: str) -> str:
    """Put one more backslash between `<` and `|`, however many there are."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), types)], names=names)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), types)], names=names)


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per segment of the formatted conversations.

    `conversations` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, then role and text; repeated rows are turns of
    their own, null roles and texts are empty, and rows without a conv_id form
    one conversation. Returns conv_id, position, segment, loss (whether a model
    is to learn it) and in_order (false from the first turn whose role may not
    follow the one before). A conversation is its segments joined by position.
    Segments are written turn by turn, so a conversation of any length streams.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                state, in_order, position = "", True, 0
                for turn in turns:
                    role = turn["role"] or ""
                    in_order = in_order and role in template.follows.get(state, ())
                    state = role
                    head = template.turn_start + _escape_role(role) + template.role_end
                    text = escape(turn["text"] or "")
                    for segment, loss in ((head, False), (text, role in template.learned), (template.turn_end, False)):
                        yield conv_id, position, segment, loss, in_order
                        position += 1

        names = ["conv_id", "position", "segment", "loss", "in_order"]
        return _in_batches(segments(), names, [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()])

    turns = conversations.select("conv_id", "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(write, _SEGMENTS)


def read_turns(formatted: str, template: Template = CHAT) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turn = re.compile(
        re.escape(template.turn_start) + "(.*?)" + re.escape(template.role_end) + "(.*?)" + re.escape(template.turn_end),
        re.DOTALL,
    )
    return [(_unescape_role(m[1]), unescape(m[2])) for m in turn.finditer(formatted)]


def conversation_digests(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """Check values of formatted conversations, read back from their segments.

    Per conversation: n_turns, turns_sha256 (of role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (of the unescaped text under
    the loss mask), formatted_chars and in_order. Only one turn at a time is held
    in memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, found in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted_chars = 0
                in_order, unread = True, []
                for r in found:
                    segment = r["segment"]
                    in_order = in_order and r["in_order"]
                    formatted_chars += len(segment)
                    if r["loss"]:
                        text = unescape(segment)
                        loss_chars += len(text)
                        learned.update(text.encode())
                    unread.append(segment)
                    if segment == template.turn_end:
                        for role, text in read_turns("".join(unread), template):
                            n_turns += 1
                            turns.update(f"{role}\n{text}\n".encode())
                        unread = []
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars, in_order

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return _in_batches(digests(), names, types)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(
        read,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, in_order boolean",
    )
