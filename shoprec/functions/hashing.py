"""Seeded pseudo-random numbers that depend only on a key, never on partitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, key: Column | str) -> Column:
    """Unsigned integer of the first 8 hex digits of md5('<seed>:<key>').

    The same key always gives the same number, on any cluster layout, so splits
    built on it are reproducible.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser, vectorised over uint64."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def uniforms(seed: int, step: int, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """(points × starts) uniforms in (0, 1) from hashes of (seed, step, start, id)."""
    with np.errstate(over="ignore"):
        base = _mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 1000003 + step))
        x = _mix(base[:, None] ^ _mix(starts.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))[None, :])
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
