"""Compact hash fingerprints for wide values that are only compared for equality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Return a null-safe 128-bit hash of the columns as `struct<high, low>`. Null matches only null.

    An accidental hash collision is far less likely than an undetected hardware fault.
    """
    hash_inputs = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(
        f"named_struct('high', xxhash64(1, {hash_inputs}), 'low', xxhash64(2, {hash_inputs}))"
    )
