"""Keyed hashing: reproducible sampling and splitting decided by a row's key.

A row's fate depends only on ``md5(salt || '|' || key)``, so the result does
not change with partitioning, row order, retries or the engine computing it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_hash(salt: str, *keys: Column | str) -> Column:
    """First 8 hex digits of md5(salt|key1|key2...) as an unsigned 32-bit integer.

    Keys must be non-null; callers filter nulls first.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", F.lit(salt), *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def below_fraction(salt: str, fraction: float, *keys: Column | str) -> Column:
    """True when the keyed hash falls below ``fraction * 2**32``."""
    return keyed_hash(salt, *keys) < F.lit(float(fraction) * TWO_POW_32)
