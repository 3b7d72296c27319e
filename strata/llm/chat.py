"""Formatting of conversations as training text with a loss mask.

Every turn becomes ``<|im_start|>role`` + line feed + text + ``<|im_end|>`` + line feed.  Inside
roles and texts each ``<|`` gets a backslash after ``<`` and each ``<\\|`` one more, so contents
never read as control strings and reading takes exactly one backslash off again.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"
COPY_BYTES = 4 << 20  # bytes placed at once, which bounds the scatter indices


def _escaped(values: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(values, ""), r"<(\\*)\|", r"<\\\1|")


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<\\" in text else text


def _escaped_roles(roles: pa.Array) -> pa.Array:
    """Roles end at a line feed, so line feeds and backslashes in them are escaped as well."""
    plain = pc.replace_substring(pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\"), "\n", "\\n")
    return _escaped(plain)


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescaped(role))


def _content(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all values, and the start and length of each."""
    wide = pa.concat_arrays([values.cast(pa.large_binary())])
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format turns whose conversations start at the rows `first`.

    Returns one string per conversation, and for each turn where its text starts in that string
    and how long it is there, in code points.
    """
    roles, texts = _escaped_roles(roles), _escaped(texts)
    fixed = np.frombuffer(f"{START}\n{END}".encode(), np.uint8)
    role_data, role_at, role_size = _content(roles)
    text_data, text_at, text_size = _content(texts)
    source = np.concatenate([fixed, role_data, text_data])
    turns = len(texts)

    # Five segments a turn: start mark, role, line feed, text, end mark.
    sizes, begins = np.empty((turns, 5), np.int64), np.empty((turns, 5), np.int64)
    for i, (at, size) in enumerate(((0, len(START)), (len(fixed) + role_at, role_size), (len(START), 1),
                                    (len(fixed) + len(role_data) + text_at, text_size), (len(START) + 1, len(END)))):
        begins[:, i], sizes[:, i] = at, size
    sizes, begins = sizes.ravel(), begins.ravel()
    ends = np.cumsum(sizes)
    buffer = pa.allocate_buffer(int(ends[-1]) if turns else 0)
    target = np.frombuffer(buffer, np.uint8)
    for low in range(0, len(target), COPY_BYTES):
        high = min(low + COPY_BYTES, len(target))
        a, b = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high, "left") + 1
        starts = np.maximum(ends[a:b] - sizes[a:b], low)
        skipped = starts - (ends[a:b] - sizes[a:b])
        lengths = np.minimum(ends[a:b], high) - starts
        index = np.repeat(begins[a:b] + skipped - starts, lengths) + np.arange(low, high)
        target[low:high] = source[index]

    bounds = np.concatenate([[0], ends[4::5]])[np.append(first, turns)].astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), buffer)
    heads = len(START) + 1 + pc.utf8_length(roles).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    whole = np.concatenate([[0], np.cumsum(heads + chars + len(END))])
    starts = whole[:-1] + heads - np.repeat(whole[first], np.diff(np.append(first, turns)))
    return formatted, starts, chars


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, `formatted`, `n_turns`, and the loss mask as
    `loss_starts` and `loss_lengths`, in code points of `formatted`.

    Turns are ordered by turn number, then role and text where numbers repeat; repeated rows
    are turns of their own.  Null roles and texts count as empty; rows without a conversation
    id form one conversation.  Only texts of assistants are under the mask.  Other columns are
    ignored.  A conversation is one string, so it has to fit in 2 GB.
    """
    ordered = (rows.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                           F.col(text).alias("text"))
               .repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text"))
    id_type = ordered.schema["id"].dataType.simpleString()
    names = [conversation, "formatted", "n_turns", "loss_starts", "loss_lengths"]

    def finished(turns: pa.Table) -> pa.RecordBatch:
        turns = turns.combine_chunks()
        ids, roles, texts = (c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in turns.columns)
        first = _starts(ids)
        formatted, starts, lengths = assemble(roles, texts, first)
        masked = pc.fill_null(pc.equal(roles, LOSS_ROLE), False).to_numpy(zero_copy_only=False)
        counts = np.add.reduceat(masked.astype(np.int32), first)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(first)), formatted, pa.array(np.diff(np.append(first, len(ids))), pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.array(starts[masked], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(lengths[masked], pa.int64()))], names)

    def run(batches):
        waiting: list[pa.RecordBatch] = []  # turns of the last conversation, which may go on
        for batch in batches:
            last = int(_starts(batch.column(0))[-1]) if batch.num_rows else 0
            goes_on = waiting and batch.num_rows and waiting[-1].column(0)[-1] == batch.column(0)[0]
            if waiting and (last or not goes_on) and batch.num_rows:
                head = batch.slice(0, last)
                yield finished(pa.Table.from_batches([*waiting, head]))
                waiting = []
            elif last:
                yield finished(pa.Table.from_batches([batch.slice(0, last)]))
            waiting.append(batch.slice(last))
        if waiting and sum(b.num_rows for b in waiting):
            yield finished(pa.Table.from_batches(waiting))

    return ordered.mapInArrow(run, f"`{conversation}` {id_type}, formatted string, n_turns long, "
                                   "loss_starts array<long>, loss_lengths array<long>")


def _starts(ids: pa.Array) -> np.ndarray:
    """Rows at which a new id begins."""
    if len(ids) < 2:
        return np.arange(len(ids))
    a, b = ids.slice(1), ids.slice(0, len(ids) - 1)
    same = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
    return np.concatenate([[0], 1 + np.flatnonzero(~same.to_numpy(zero_copy_only=False))])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts from which a string was formatted."""
    turns = (t.removeprefix(START).split("\n", 1) for t in formatted.split(END)[:-1])
    return [(_unescaped_role(role), _unescaped(text)) for role, text in turns]


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: number of turns, digests of turns and of masked text, lengths."""
    def digests(texts, starts, lengths):
        turns = read_turns(texts)
        loss = "".join(_unescaped(texts[s:s + n]) for s, n in zip(starts, lengths, strict=True))
        return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(texts))

    kind = formatted.schema[conversation].dataType.simpleString()
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        for batch in batches:
            ids, *columns = batch.columns
            found = list(zip(*map(digests, *(c.to_pylist() for c in columns)), strict=True)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(found, types, strict=True))], names)

    return formatted.select(conversation, "formatted", "loss_starts", "loss_lengths").mapInArrow(
        run, f"`{conversation}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
