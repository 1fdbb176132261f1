"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike `rand`, these values are stable across partitioning, input order and task retries. `purpose`
salts the hash, so values generated for different purposes are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lot(key_col: str, seed: int, purpose: str) -> Column:
    """Return a seeded 64-bit hash of the key. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), key_col)


def uniform(key_col: str, seed: int, purpose: str) -> Column:
    """Return a deterministic, uniformly distributed double in [0, 1) for each key."""
    return F.shiftrightunsigned(lot(key_col, seed, purpose), 11) / float(2**53)


def hash_bucket(hash_col: Column | str, bits: int) -> Column:
    """Map a 64-bit hash to one of 2^bits equal-width buckets, numbered in ascending hash order."""
    return (F.shiftright(hash_col, 64 - bits) + 2 ** (bits - 1)).cast("int")
