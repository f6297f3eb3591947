"""Deterministic surrogate keys that require no sequence, sort or lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def surrogate_key(natural_key: str) -> Column:
    """Hash a 64-bit natural key to an opaque 64-bit surrogate key, preserving nulls.

    XXH64 is invertible on a single 64-bit value, so keys never collide. Fact and dimension tables
    can derive their keys independently, and task retries produce the same keys.
    """
    return expr(f"nvl2({natural_key}, xxhash64({natural_key}), NULL)")


def date_key(date_col: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")
