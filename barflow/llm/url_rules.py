"""URL allow and block rules by a bit-parallel wildcard automaton.

All rules are glob patterns over a canonical URL, its host and path. Their
signs lie end to end in the bits of a few machine words. One step of the
automaton shifts the words, keeps the bits whose sign fits the next character
and lets wildcards stay, which follows every pattern at once; a whole batch of
URLs takes each step together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains and the start of a path, as in ``example.org/news/``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        """Patterns of the host itself and of subdomains: ``*`` stands for any characters but /, ``**`` for any."""
        return self.text + "**", "*." + self.text + "**"


class GlobAutomaton:
    """Shift-And masks of glob patterns; bit k of the state is set when the signs before place k have been read."""

    def __init__(self, globs: Sequence[str]) -> None:
        signs: list[tuple[int | None, str]] = []  # a byte and no wildcard, or the wildcard that may stay at this place
        starts, ends = [], []
        for glob in globs:
            starts.append(len(signs))
            stay = ""
            for part in glob.replace("**", "\0").encode():
                if part in (0, 42):
                    stay = "any" if part == 0 else "segment"
                else:
                    signs.append((part, stay))
                    stay = ""
            ends.append(len(signs))
            signs.append((None, stay))
        words = len(signs) // 64 + 1
        self.fits = np.zeros((256, words), np.uint64)
        self.stays = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.final = np.zeros(words, np.uint64)
        self.ends = ends
        bit = lambda k: (k // 64, np.uint64(1 << (k % 64)))
        for k, (byte, stay) in enumerate(signs):
            word, one = bit(k)
            if byte is not None:
                self.fits[byte, word] |= one
            if stay:
                self.stays[:, word] |= one
                if stay == "segment":
                    self.stays[ord("/"), word] &= ~one
        for a, b in zip(starts, ends):
            self.start[bit(a)[0]] |= bit(a)[1]
            self.final[bit(b)[0]] |= bit(b)[1]

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """For every text, which patterns it fits."""
        state = np.tile(self.start, (len(texts), 1))
        lengths = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum(lengths) - lengths
        left = np.arange(len(texts))
        for i in range(int(lengths.max(initial=0))):
            # Texts that ended, or whose state can only stay as it is, drop out.
            live = state[left]
            moving = (live & ~(self.final & self.stays[0] & self.stays[ord("/")])).any(1)
            left = left[moving & (lengths[left] > i)]
            if not len(left):
                break
            live, byte = state[left], data[offsets[left] + i]
            read = live & self.fits[byte]
            carried = np.zeros_like(read)
            carried[:, 1:] = read[:, :-1] >> np.uint64(63)
            state[left] = (read << np.uint64(1)) | carried | (live & self.stays[byte])
        return np.stack([(state[:, e // 64] >> np.uint64(e % 64)) & np.uint64(1) for e in self.ends], axis=1).astype(bool) if self.ends else np.zeros((len(texts), 0), bool)


def host(url: Column) -> Column:
    """What stands between the first :// and /, ?, # or the end, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", url_col: str = "url") -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits a URL decides, of equally long ones the first.
    ``rule`` is null and the verdict ``otherwise`` where none fits, as for null
    URLs and those without a host. Columns of the same names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in added]
    # The longest rule stands first, and argmax finds the first that fits.
    ranked = sorted(rules, key=lambda r: -len(r.text))
    globs = [g for r in ranked for g in r.globs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            urls = [(h + p).encode() for h, p in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist())]
            fit = automaton.matches(urls).reshape(len(urls), len(ranked), 2).any(2)
            best = [int(x.argmax()) if x.any() else None for x in fit]
            rule = pa.array([None if b is None else ranked[b].text for b in best], pa.string())
            verdict = pa.array([otherwise if b is None else ranked[b].verdict for b in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], names=[*kept, *added])

    rows = pages.select(*[F.col(f"`{c}`") for c in kept], host(pages[url_col]).alias("host"), path(pages[url_col]).alias("path"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, rule string, verdict string")
