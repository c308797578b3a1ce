"""Repeatable random draws as column expressions.

A draw is a hash of (seed, stream, row identity, slot), so it depends only
on what it describes, never on partitioning, ordering or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def uniform(seed: int, stream: str, *parts: Column | str) -> Column:
    """U(0, 1), open at both ends."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), *cols), 12)
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, stream: str, *parts: Column | str) -> Column:
    """Standard normal by Box-Muller from two independent uniforms."""
    u1 = uniform(seed, stream + ":a", *parts)
    u2 = uniform(seed, stream + ":b", *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
