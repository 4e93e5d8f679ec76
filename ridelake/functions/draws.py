"""Deterministic pseudorandom values derived by hashing a seed and a row key.

Unlike `rand`, which depends on partitioning, these are reproducible across repartitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions import ColumnOrName

_DOUBLE_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def random_fraction(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a double sampled uniformly from [0, 1)."""
    return F.shiftrightunsigned(
        random_bits(seed, salt, *key_cols), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def random_integer(
    seed: int, salt: str, *key_cols: ColumnOrName, among: range
) -> Column:
    """Return a bigint sampled uniformly from the range `among`."""
    return (
        F.pmod(random_bits(seed, salt, *key_cols), F.lit(len(among))) * among.step
        + among.start
    )
