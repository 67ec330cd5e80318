"""Conversations as training text in a chat template, with the spans that count for the loss.

    <|im_start|>ROLE
    TEXT<|im_end|>

Control strings inside texts are made harmless reversibly: `<|` becomes `<\\|`, and if
backslashes stand between `<` and `|` already, one more is added.

Texts are assembled column by column: lengths of all pieces, cumulative offsets, then
one copy of each column into one buffer.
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

from tallyspark.llm.sequences import row_slices

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
#: Role whose texts are learned.
LEARNED = "assistant"
#: A longer conversation goes on in further parts, cut between turns.
PART_BYTES = 1 << 20


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles on one line."""
    return pc.replace_substring(pc.replace_substring(escape(roles), "%", "%25"), "\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def assembled(columns: list[pa.Array | str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all columns joined, as one buffer, and where each column's piece starts (and the row ends)."""
    rows = max(len(c) for c in columns if not isinstance(c, str))
    pieces = []
    for column in columns:
        if isinstance(column, str):
            data = np.frombuffer(column.encode(), np.uint8)
            pieces.append((data, np.zeros(rows, np.int64), np.full(rows, len(data))))
        else:
            _, _, data, at = next(row_slices(column, 1 << 62))
            pieces.append((data, at[:-1], np.diff(at)))
    ends = np.cumsum(np.stack([n for *_, n in pieces], axis=1).reshape(-1))
    starts = np.concatenate([[0], ends[:-1]]).reshape(rows, -1)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k, (data, source, n) in enumerate(pieces):
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(starts[:, k], n) + step] = data[np.repeat(source, n) + step]
    return out, np.column_stack([starts, ends.reshape(rows, -1)[:, -1]])


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = object(), 0
    for whole in batches:
        for lo, hi, _, _ in row_slices(whole["text"], PART_BYTES):
            batch = whole.slice(lo, hi - lo)
            roles, texts = batch["role"].fill_null(""), batch["text"].fill_null("")
            data, at = assembled([START, escape_roles(roles), "\n", escape(texts), END])
            ids = batch["conv_id"].to_pylist()
            heads = [i for i, c in enumerate(ids) if i == 0 or c != ids[i - 1]]
            learned = pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False)
            rows = {"conv_id": [], "part": [], "text": [], "loss": []}
            for lo_turn, hi_turn in zip(heads, [*heads[1:], len(ids)]):
                part = part + 1 if ids[lo_turn] == last else 0
                last, begin = ids[lo_turn], at[lo_turn, 0]
                turns = np.arange(lo_turn, hi_turn)[learned[lo_turn:hi_turn]]
                rows["conv_id"].append(last)
                rows["part"].append(part)
                rows["text"].append(data[begin:at[hi_turn - 1, -1]].tobytes().decode())
                rows["loss"].append([{"start": int(a - begin), "end": int(b - begin)} for a, b in at[turns, 3:5]])
            yield pa.record_batch([pa.array(rows["conv_id"], batch["conv_id"].type), pa.array(rows["part"], pa.int32()), pa.array(rows["text"], pa.string()),
                                   pa.array(rows["loss"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                                  names=[*rows])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, text) in order of turn.

    Returns conv_id, part, text and loss: the byte spans of `text` that hold what the
    assistant says.  A conversation of up to about PART_BYTES is one row, or more if it
    lies across batches; parts count from 0 and follow each other in the partition.  A
    null text or role is empty; repeated turns stay, ordered by role and text.  All turns
    without a conv_id make up one conversation.  Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_formatted, "conv_id long, part int, text string, loss array<struct<start: int, end: int>>"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    now, state = None, None

    def result() -> tuple:
        turns, told, chars, loss, size = state
        return now, turns, told.hexdigest(), chars, loss.hexdigest(), size

    for batch in batches:
        done = []
        for conv, part, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "text", "loss"))):
            if part == 0:
                if state:
                    done.append(result())
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in TURN.findall(text):
                state[0] += 1
                state[1].update(f"{unescape_role(role)}\n{unescape(said)}\n".encode())
            raw = text.encode()
            for span in spans:
                said = unescape(raw[span["start"]:span["end"]].decode())
                state[2] += len(said)
                state[3].update(said.encode())
            state[4] += len(text)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 6, _KINDS)], names=names)
    if state:
        yield pa.record_batch([pa.array([x], k) for x, k in zip(result(), _KINDS)], names=names)


_KINDS = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read back from the formatted rows.

    `formatted` must come straight from `format_conversations`, or be dealt and sorted by
    conversation and part.
    """
    return formatted.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
