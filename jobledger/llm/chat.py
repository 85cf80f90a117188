"""Chat conversations as training text, assembled column by column.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings of
common chat templates inside a role or text get a backslash after their first
character, and one more if they have some already, so that no text can end its
turn and every text can be read back.

A batch of conversations is put together at once: the parts of all turns are
listed by where they lie and how long they are, running sums give their places
in the result, and one indexed copy fills the result's buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = (b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>")
CONTROL = r"\|im_(?:start|sep|end)\|>|/?s>|/?INST\]"
TO_ESCAPE = re.compile(rb"[<\[](?=(\\*(?:" + CONTROL.encode() + rb")))")
ESCAPED = re.compile(r"([<\[])\\(\\*(?:" + CONTROL + "))")


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes, escaped, and where each text starts and the last one ends."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    data, offsets = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    spans = np.array([(m.start(), m.end(1)) for m in TO_ESCAPE.finditer(data)], np.int64).reshape(-1, 2)
    # A control string must not begin in one text and end in the next.
    inside = np.searchsorted(offsets, spans[:, 0], "right") == np.searchsorted(offsets, spans[:, 1] - 1, "right")
    places = spans[inside, 0] + 1
    return np.insert(data, places, ord("\\")), offsets + np.searchsorted(places, offsets)


def assembled(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """The text of each conversation and its loss spans: what the assistant says, in code points."""
    flat = turns.flatten()
    roles, texts = flat.field("role"), flat.field("text")
    role_bytes, role_at = _bytes_of(roles)
    text_bytes, text_at = _bytes_of(texts)
    marks = np.frombuffer(b"".join(MARKS), np.uint8)
    pool = np.concatenate([marks, role_bytes, text_bytes])
    mark_at = np.cumsum([0, *map(len, MARKS)])
    n = len(flat)
    # Start mark, role, separator, text, end mark: where each lies in the pool and how long it is.
    begin = np.empty((n, 5), np.int64)
    size = np.empty((n, 5), np.int64)
    for k, mark in ((0, 0), (2, 1), (4, 2)):
        begin[:, k], size[:, k] = mark_at[mark], len(MARKS[mark])
    begin[:, 1], size[:, 1] = role_at[:-1] + len(marks), np.diff(role_at)
    begin[:, 3], size[:, 3] = text_at[:-1] + len(marks) + len(role_bytes), np.diff(text_at)
    stops = np.cumsum(size.ravel())
    total = int(stops[-1]) if n else 0
    shift = np.repeat(begin.ravel() - (stops - size.ravel()), size.ravel())
    buffer = pa.allocate_buffer(total)
    out = np.frombuffer(buffer, np.uint8)
    np.take(pool, shift + np.arange(total), out=out)

    stops = np.concatenate([[0], stops])
    first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(turns), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    offsets = stops[5 * first]
    formatted = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(offsets.astype(np.int64)), buffer)
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    said = np.flatnonzero(pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy(zero_copy_only=False))
    before = characters[offsets[np.searchsorted(first, said, "right") - 1]]
    ends = [pa.array(characters[stops[5 * said + k]] - before, pa.int64()) for k in (3, 4)]
    spans = pa.StructArray.from_arrays(ends, ["start", "stop"])
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(np.searchsorted(said, first), pa.int32()), spans)


def formatted_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, formatted, loss) for every conversation; ``loss`` lists (start, stop) of the assistant's texts.

    Turns are in the order of ``turn_col``, equal ones by role and text, and
    repeated rows are repeated turns. A null role or text is empty. Rows without
    an id form one conversation.
    """
    said = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    ordered = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *assembled(batch.column(1))], ["id", "formatted", "loss"])

    ids = turns.schema[id_col].dataType.simpleString()
    out = ordered.mapInArrow(assemble, f"id {ids}, formatted string, loss array<struct<start:long,stop:long>>")
    return out.withColumnRenamed("id", id_col)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation."""
    start, separator, end = (m.decode() for m in MARKS)
    turns = [t.removeprefix(start).partition(separator) for t in formatted.split(end)[:-1]]
    return [(unescaped(role), unescaped(text)) for role, _, text in turns]


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns, loss text and length of formatted conversations, read back from them and hashed."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist()):
                turns = read_turns(text)
                said = "".join(unescaped(text[s["start"] : s["stop"]]) for s in spans)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), digest(said), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch[id_col], *columns], [id_col, *(c.split()[0] for c in found)])

    found = ("n_turns long", "turns_sha256 string", "loss_chars long", "loss_sha256 string", "formatted_chars long")
    ids = chats.schema[id_col].dataType.simpleString()
    return chats.select(id_col, "formatted", "loss").mapInArrow(read, ", ".join([f"{id_col} {ids}", *found]))
