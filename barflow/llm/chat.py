"""Chat turns as token ids with a loss mask, assembled token by token.

A prompt turn is ``[INST] role [TEXT] text [/INST]`` and a reply (role
assistant) is ``<s> text </s>``, without the blanks. Roles and texts are encoded
on their own and the reserved ids of the marks are put between them, so no text
can merge with a mark. Texts that spell a mark are escaped, and reading back
removes exactly what escaping added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tokenizer_files import byte_level_encoding, encode_text

MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "[TEXT]")
REPLY = "assistant"
ESCAPE = "⁠"  # a word joiner, which shows nothing
_SPELLED = re.compile(f"([<\\[])({ESCAPE}*)(?=/?s>|/?INST\\]|TEXT\\])")
_ESCAPED = re.compile(f"([<\\[]){ESCAPE}({ESCAPE}*)(?=/?s>|/?INST\\]|TEXT\\])")


def escape(text: str) -> str:
    """One more escape sign after the first character of everything that spells a mark, escaped before or not."""
    return _SPELLED.sub(rf"\1{ESCAPE}\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(encode, first_id: int, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one turn; marks have the ids from ``first_id`` on, in the order of MARKS."""
    mark = {m: [first_id + i] for i, m in enumerate(MARKS)}
    said = encode(escape(text))
    if role == REPLY:
        segments, learnt = [mark["<s>"], said, mark["</s>"]], 1
    else:
        segments, learnt = [mark["[INST]"], encode(escape(role)), mark["[TEXT]"], said, mark["[/INST]"]], None
    ids = np.array([i for s in segments for i in s], np.int32)
    # One up where a learnt segment starts and one down where it ends; running sums make the mask.
    steps = np.zeros(len(ids) + 1, np.int8)
    if learnt is not None:
        start = sum(map(len, segments[:learnt]))
        steps[start] += 1
        steps[start + len(segments[learnt])] -= 1
    return ids, np.cumsum(steps[:-1]).astype(bool)


def format_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id``, ``turn``, ``ids`` and ``loss`` (a flag for each id) of every row with conv_id, turn, role and text.

    Null roles and texts count as empty. Repeated turns are all kept. Other
    columns are ignored. A conversation is its rows in order of turn, nulls
    first, and of ids among equal turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        encode = partial(encode_text, encoding, encoding.encode_ordinary)
        for batch in batches:
            made = [format_turn(encode, encoding.n_vocab, r or "", t or "") for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            ids, loss = pa.array([i for i, _ in made], pa.list_(pa.int32())), pa.array([m for _, m in made], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids, loss], names=["conv_id", "turn", "ids", "loss"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "conv_id long, turn long, ids array<int>, loss array<boolean>")


def read_turn(decode, first_id: int, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, learnt text and the number of characters of a formatted turn."""
    cuts = np.flatnonzero(ids >= first_id)
    parts = [decode(ids[a + 1 : b].tolist()) for a, b in zip(cuts, cuts[1:])]
    role = REPLY if len(parts) == 1 else unescape(parts[0])
    size = sum(map(len, parts)) + sum(len(MARKS[i - first_id]) for i in ids[cuts].tolist())
    return role, unescape(parts[-1]), unescape(decode(ids[loss].tolist())), size


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What every formatted conversation says, read back from its ids and mask.

    One row per conversation: ``n_turns``, ``turns_sha256`` (role, line end,
    text, line end of each turn), ``loss_chars`` and ``loss_sha256`` of all learnt
    text, and ``formatted_chars``. Turns pass one by one in sorted order, so a
    long conversation takes no more memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        state, done = None, []

        def closed(s: list) -> tuple:
            return s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for conv, ids, loss in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if state is None or state[0] != conv:
                    if state is not None:
                        done.append(closed(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                flags = loss.values.to_numpy(zero_copy_only=False)
                role, text, learnt, size = read_turn(encoding.decode, encoding.n_vocab, ids.values.to_numpy(), flags)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learnt)
                state[4].update(learnt.encode())
                state[5] += size
            if done:
                yield batch_of(done)
                done = []
        if state is not None:
            yield batch_of([closed(state)])

    rows = formatted.select("conv_id", "turn", "ids", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return rows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
