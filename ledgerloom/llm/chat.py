"""Chat turns as training text that reads back exactly.

A turn is ``<s>role``, a line feed, the text and ``</s>``; a conversation is its turns one after
another. A strict parser reads each turn back as soon as it is written. Where it does not
find the same role and text, the control strings in them get a backslash behind their first
character, which the parser takes away again.

Turns are written one by one and in parallel. Reading a conversation back goes through
its turns in order and holds one at a time, however many there are.

Null roles and texts count as empty. Turns with the same number are ordered by role and text.
Rows without a conv_id are one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks of this template and of others that tokenizers turn into control tokens, first character apart.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>|\|[a-z_]+\|>)"
MARKS = re.compile(CONTROL)
BARE = re.compile(CONTROL.replace(r"(\\*)", "()"))
ESCAPED = re.compile(CONTROL.replace(r"\\*", r"\\+"))
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return MARKS.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def parse_turn(written: str) -> tuple[str, str]:
    """The role and text of a written turn."""
    role, line, text = written[3:-4].partition("\n")
    if not (written.startswith("<s>") and written.endswith("</s>") and line) or BARE.search(role) or BARE.search(text):
        raise ValueError("not a turn")
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def _reads_back(written: str, role: str, text: str) -> bool:
    try:
        return parse_turn(written) == (role, text)
    except ValueError:
        return False


def write_turn(role: str, text: str) -> tuple[str, int]:
    """The written turn, and where its text begins."""
    for plain in (str, escape):
        head = f"<s>{plain(one_line(role))}\n"
        written = f"{head}{plain(text)}</s>"
        if _reads_back(written, role, text):
            return written, len(head)
    raise ValueError(f"the role {role!r} cannot be written")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, written, loss_start, loss_end) for each row of ``turns`` (conv_id, turn, role, text).
    The loss mask covers the code points from ``loss_start`` to ``loss_end``: what the assistant says."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, starts, ends = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                written, start = write_turn(role or "", text or "")
                made.append(written)
                starts.append(start if role == TRAINED_ROLE else 0)
                ends.append(len(written) - 4 if role == TRAINED_ROLE else 0)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], pa.array(made, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                             ["conv_id", "turn", "written", "loss_start", "loss_end"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(write, "conv_id long, turn long, written string, loss_start long, loss_end long")


def chat_digests(written: DataFrame) -> DataFrame:
    """What written conversations hold, read back: the number and digest of their turns, and the length
    and digest of the text under the loss mask."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def closed() -> dict:
            count, turns, chars, loss, size = state
            return dict(zip(names, (current, count, turns.hexdigest(), chars, loss.hexdigest(), size), strict=True))

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds, strict=True))))

        for batch in batches:
            for conv_id, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "written", "loss_start", "loss_end")), strict=True):
                if state is None or conv_id != current:
                    done += [closed()] if state else []
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = parse_turn(text)
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield batch_of(done)
            done = []
        yield batch_of([closed()] if state else [])

    ordered = written.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "written")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
