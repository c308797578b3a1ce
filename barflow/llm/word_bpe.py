"""BPE encoding and decoding with forced boundaries.

Two neighbouring bytes that occur inside no token of the vocabulary can never
end up in one token. Every such place is a certain cut: the fragments between
cuts are encoded on their own and their ids joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.tokenizer_files import bytes_by_sign

WORD_END = "</w>"
_END = "\0"  # stands for it in fragments
#: Words that a task remembers the ids of.
REMEMBERED = 400_000
#: Letters for which lower-casing and splitting need no tables of the tokenizer's library.
_PLAIN = regex.compile(r"[!-~¡-ɏ]+")


class WordBPE:
    """Encoder and decoder of a lower-casing BPE tokenizer file whose tokens mark word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        split = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.library = Tokenizer.from_file(path)
        self.sign_of = {b: sign for sign, b in bytes_by_sign().items()}
        # The merges as ranks of the strings they make, after single bytes and the signs of single bytes.
        made = [a + b for a, b in (m if isinstance(m, list) else m.split(" ") for m in merges)]
        order = [*self.sign_of.values(), *(s + WORD_END for s in self.sign_of.values()), *made]
        ranks = {bytes([i]): i for i in range(256)}
        self.id_of_rank = [-1] * 256
        for token in order:
            key = token.replace(WORD_END, _END).encode()
            if key in ranks:
                self.id_of_rank[ranks[key]] = vocab[token]
            else:
                ranks[key] = len(ranks)
                self.id_of_rank.append(vocab[token])
        self.merged = tiktoken.Encoding("fragments", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        shown = (t.replace(WORD_END, _END) for t in vocab if t not in self.special)
        self.joins = {t[i : i + 2] + _END * (t[i + 2 :] == _END) for t in shown for i in range(len(t) - 1)}
        self.known: dict[bytes, bytes] = {}

    def word(self, word: str) -> list[int]:
        """Ids of one word, given as signs of its bytes: its fragments between certain cuts, each encoded on its own."""
        last = len(word) - 1
        ids, start = [], 0
        for i in range(last):
            if (word[i : i + 2] if i < last - 1 else word[i:] + _END) not in self.joins:
                ids += self.merged(word[start : i + 1])
                start = i + 1
        ids += self.merged(word[start:] + _END)
        return [self.id_of_rank[i] for i in ids]

    def run(self, text: str) -> list[int]:
        """Ids of text without reserved strings."""
        if text.isascii() and text.isprintable():
            words = self.words.findall(text.lower())
        elif _PLAIN.fullmatch(text):
            words = ["".join(map(self.sign_of.__getitem__, w.encode())) for w in self.words.findall(text.lower())]
        else:
            words = [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        return [i for w in words for i in self.word(w)]

    def chunk(self, raw: bytes) -> bytes:
        """Ids, as little-endian 32-bit numbers, of text that holds no ASCII white space."""
        text, ids, start = raw.decode(), [], 0
        for mark in self.marks.finditer(text) if self.marks and "<" in text else ():
            ids += [*self.run(text[start : mark.start()]), self.special[mark[0]]]
            start = mark.end()
        ids += self.run(text[start:])
        out = np.array(ids, "<i4").tobytes()
        if len(raw) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[raw] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        known, chunk = self.known.get, self.chunk
        # No token and no rule of the tokenizer reaches over white space.
        return np.frombuffer(b"".join([known(w) or chunk(w) for w in text.encode().split()]), "<i4")

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def word_bpe(path: str) -> WordBPE:
    return WordBPE(path)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` (array of int) of every row's whole text; null and empty texts have none. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """The rows with ``decoded``, the text of their ids; rows without ids get the empty text."""
    others = [c for c in encoded.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [bpe.decode(x or []) for x in part.column(len(others)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*others, ids_col, "decoded"])

    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in [*others, ids_col])
    return encoded.select(*others, ids_col).mapInArrow(run, f"{schema}, decoded string")
