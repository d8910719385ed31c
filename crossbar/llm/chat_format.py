"""Format conversations for training, with a loss mask over the assistant's words.

Each turn is its role's opening, the text and its role's ending. Control strings inside texts get a
backslash after their first character, so no text can end a turn, and take it off again
when read back. Output is put together for a whole batch at once: from the lengths of all segments follow
their places in one buffer, into which openings, texts and endings are copied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossbar.llm.hashed_text import utf8_buffers

#: Openings and endings by role. Other roles are named in their opening.
TEMPLATE = {"system": ("[SYS] ", " [/SYS]\n"), "user": ("[INST] ", " [/INST]\n"), "assistant": ("<s>", "</s>\n")}
_OTHER = ("[ROLE=", "[/ROLE]\n")
_CONTROL = r"/?(?:s>|SYS\]|INST\]|ROLE[=\]])"
_TURN = re.compile(r"(?:\[SYS\] (.*?) \[/SYS\]|\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|\[ROLE=([^\n]*)\n(.*?)\[/ROLE\])\n", re.S)


def escape(texts: pa.Array) -> pa.Array:
    """Keep control strings inside texts from being read as such."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*{_CONTROL})", r"\1\\\2")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*{_CONTROL})", r"\1\2", text)


def assemble(parts: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join text columns row by row: the bytes of all rows, and where every part of every row begins."""
    buffers = [utf8_buffers(p) for p in parts]
    lengths = np.stack([np.diff(offsets) for _, offsets in buffers], axis=1)
    begins = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(begins[-1], dtype=np.uint8)
    for k, (data, offsets) in enumerate(buffers):
        length = lengths[:, k]
        shift = begins[:-1].reshape(lengths.shape)[:, k] - offsets[:-1]
        source = np.arange(offsets[0], offsets[-1])
        out[source + np.repeat(shift, length)] = data[source]
    return out, begins


def _ends(roles: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The opening and the ending of each turn."""
    encoded = roles.dictionary_encode()
    names = encoded.dictionary
    safe = pc.replace_substring(pc.replace_substring(escape(names), "\\", "\\\\"), "\n", "\\n").to_pylist()
    known = names.to_pylist()
    opening = [TEMPLATE[n][0] if n in TEMPLATE else f"{_OTHER[0]}{s}\n" for n, s in zip(known, safe, strict=True)]
    ending = [TEMPLATE[n][1] if n in TEMPLATE else _OTHER[1] for n in known]
    return pa.array(opening, pa.string()).take(encoded.indices), pa.array(ending, pa.string()).take(encoded.indices)


def _runs(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Turns in runs that end between conversations; only one with over ``max_bytes`` of text goes over several runs."""
    held = None
    for part in (b.slice(low, 2000) for b in batches for low in range(0, b.num_rows, 2000)):
        if held is not None:
            part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
        ids = part.column("conv_id").to_pylist()
        first = len(ids) - 1
        while first and ids[first - 1] == ids[-1]:
            first -= 1
        open_text = part.column("text").slice(first)
        if (pc.sum(pc.binary_length(open_text)).as_py() or 0) > max_bytes:
            first = len(ids)
        if first:
            yield part.slice(0, first)
        held = part.slice(first) if first < len(ids) else None
    if held is not None:
        yield held


def _formatted(max_bytes: int):
    names = ["conv_id", "piece", "formatted", "loss_starts", "loss_ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, piece = object(), 0
        for batch in _runs(batches, max_bytes):
            roles = pc.fill_null(batch.column("role"), "")
            texts = escape(pc.fill_null(batch.column("text"), ""))
            opening, ending = _ends(roles)
            out, begins = assemble([opening, texts, ending])
            starts = begins[:-1].reshape(-1, 3)
            turn_at = np.append(starts[:, 0], len(out))
            learned = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
            ids = batch.column("conv_id").to_pylist()
            rows: list[tuple] = []
            first = 0
            while first < len(ids):
                last = first + 1
                while last < len(ids) and ids[last] == ids[first] and turn_at[last + 1] - turn_at[first] <= max_bytes:
                    last += 1
                piece = piece + 1 if ids[first] == latest else 0
                latest = ids[first]
                own = np.flatnonzero(learned[first:last]) + first
                base = turn_at[first]
                rows.append((latest, piece, out[base : turn_at[last]].tobytes(), (starts[own, 1] - base).tolist(), (starts[own, 2] - base).tolist()))
                first = last
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            columns[2] = columns[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def format_conversations(turns: DataFrame, max_bytes: int = 8 << 20) -> DataFrame:
    """Format conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``piece``, ``formatted``, ``loss_starts`` and ``loss_ends``, the byte spans in
    ``formatted`` that a model learns to write. A long conversation continues in further pieces, cut between turns;
    pieces of a conversation follow one another in one partition, so no task holds a whole one.

    Null roles and texts count as empty. Turns with equal numbers are ordered by role and text and all stay, as do
    repeated rows; null numbers come first. Rows without ``conv_id`` form one conversation. Other columns are not read.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), F.col("role").alias("role"), F.col("text").alias("text"))
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_formatted(max_bytes), "conv_id long, piece long, formatted string, loss_starts array<long>, loss_ends array<long>")
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read back from formatted text."""
    turns = []
    for found in _TURN.finditer(formatted):
        system, user, assistant, role, text = found.groups()
        if role is not None:
            name = re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", role)
            turns.append((unescape(name), unescape(text)))
        else:
            role, text = next((r, t) for r, t in (("system", system), ("user", user), ("assistant", assistant)) if t is not None)
            turns.append((role, unescape(text)))
    return turns
