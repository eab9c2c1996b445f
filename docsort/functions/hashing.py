"""Seeded hashes for repeatable, partition-independent random choices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, purpose: str, *keys) -> Column:
    """A 64-bit hash of (seed, purpose, keys).

    Each sampling step passes its own ``purpose`` so that, for one seed, the
    choices of different steps are independent. The value depends only on the
    key columns, never on partitioning or row order.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def hash_bucket(h, bits: int = 10) -> Column:
    """The top ``bits`` bits of a signed 64-bit hash, monotone in the hash order."""
    c = F.col(h) if isinstance(h, str) else h
    return F.shiftright(c, 64 - bits)
