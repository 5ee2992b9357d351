r"""Conversations as training text with a loss mask.

Each turn becomes ``<turn:ROLE>``, a line feed, its text, ``</turn>`` and a line
feed.  A backslash stands before every ``\``, ``<`` and ``>`` of a role or text,
so that no text can imitate a mark and every text can be read back.

The text is assembled column by column: lengths of all segments, their offsets,
then one indexed copy of all bytes into the buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import slices, text_buffers

OPEN, NAMED, CLOSE = b"<turn:", b">\n", b"</turn>\n"
TURN = re.compile(r"<turn:((?:[^\\<>]|\\.)*)>\n((?:[^\\<>]|\\.)*)</turn>\n", re.S)
FORMATTED_SCHEMA = "conv_id long, n_turns long, formatted string, loss array<struct<start:long,length:long>>"


def escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column with its control characters escaped, and each row's length."""
    data, bounds = text_buffers(column)
    data = data[bounds[0]:bounds[-1]]
    control = (data == ord("\\")) | (data == ord("<")) | (data == ord(">"))
    before = np.cumsum(np.concatenate([[0], control]))
    out = np.full(len(data) + int(before[-1]), ord("\\"), np.uint8)
    out[np.arange(len(data)) + before[1:]] = data
    ends = bounds - bounds[0]
    return out, np.diff(ends + before[ends])


def format_turns(rows: pa.Table | pa.RecordBatch, masked_role: str) -> pa.RecordBatch:
    """One row for each run of rows with the same ``_conversation``."""
    count = rows.num_rows
    parts = [(np.frombuffer(OPEN, np.uint8), None), escaped(rows.column("role")), (np.frombuffer(NAMED, np.uint8), None),
             escaped(rows.column("text")), (np.frombuffer(CLOSE, np.uint8), None)]
    lengths = np.stack([np.full(count, len(data)) if own is None else own for data, own in parts], axis=1)
    starts = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(starts[-1], np.uint8)
    for i, (data, own) in enumerate(parts):
        begin = starts[:-1].reshape(count, -1)[:, i]
        if own is None:
            out[begin[:, None] + np.arange(len(data))] = data
        else:
            out[np.arange(len(data)) + np.repeat(begin - (np.cumsum(own) - own), own)] = data
    keys = rows.column("_conversation").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    turn_starts = starts[:-1].reshape(count, -1)
    cuts = np.append(turn_starts[first, 0], starts[-1])
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(out))
    masked = np.flatnonzero(np.array([role == masked_role for role in rows.column("role").to_pylist()], bool))
    owner = np.searchsorted(first, masked, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(turn_starts[masked, 3] - cuts[owner]), pa.array(lengths[masked, 3])], ["start", "length"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([rows.column("conv_id").take(pa.array(first)), pa.array(np.diff(first, append=count)),
                                       text.cast(pa.string()), loss], ["conv_id", "n_turns", "formatted", "loss"])


def _format(masked_role: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns in, conversations out; the last one of a batch waits for its further turns."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, "text"):
        keys = batch.column("_conversation").to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column("_conversation")[0].as_py() != keys[0]:
            yield format_turns(pa.Table.from_batches(held).combine_chunks().to_batches()[0], masked_role)
            held = []
        if len(changes):
            yield format_turns(pa.Table.from_batches([*held, batch.slice(0, changes[-1])]).combine_chunks().to_batches()[0], masked_role)
            held = [batch.slice(changes[-1])]
        else:
            held.append(batch)
    if held:
        yield format_turns(pa.Table.from_batches(held).combine_chunks().to_batches()[0], masked_role)


def format_conversations(conversations: DataFrame, masked_role: str = "assistant") -> DataFrame:
    """``(conv_id, n_turns, formatted, loss)`` for each conversation of ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, then by role and text; repeated rows are
    repeated turns.  ``loss`` lists the byte ranges of ``formatted`` that hold
    the (escaped) texts of ``masked_role``.  Null roles and texts are empty.
    Each row without ``conv_id`` is a conversation of its own.  Other columns
    are ignored.  One conversation must fit in a task's memory, as it must in
    a row of the result.
    """
    alone = F.concat_ws(":", F.lit("row"), F.monotonically_increasing_id())
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("string"), alone).alias("_conversation"),
                                F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("_conversation").sortWithinPartitions("_conversation", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: _format(masked_role, batches), FORMATTED_SCHEMA)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``formatted`` was made from."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]
