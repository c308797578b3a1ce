"""Reading public tokenizer files."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken

#: How byte-level BPE vocabularies of this kind split text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bytes_by_sign() -> dict[str, int]:
    """The byte that each printable sign stands for in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these stand for themselves; the others follow from 256 on
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder of a byte-level BPE tokenizer file; its ids are those of the file's own library."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    signs = bytes_by_sign()
    added = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(signs[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


#: Runs of white space from this length on are kept from the split pattern, which would run out of stack on very long ones.
LONG_BLANK = 20_000
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


def encode_text(encoding: tiktoken.Encoding, encode: Callable[[str], list[int]], text: str) -> list[int]:
    """What ``encode`` gives for the text, however much white space stands together in it.

    Such a run is one word for the split pattern, but for its last sign if more text follows.
    """
    if len(text) < LONG_BLANK:
        return encode(text)
    ids, at = [], 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encode(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end].encode())
        at = end
    return ids + encode(text[at:])
