"""Repeatable pseudo-random numbers from keys.

``seeded_hash(seed, key)`` is the first eight hex digits of MD5('seed:key') read as an
unsigned 32-bit integer and divided by 2^32: a number in [0, 1) that depends only on
the seed and the key. Splits, samples and seeds built on it do not change with the
number of partitions, the row order or the other rows, and any SQL engine with MD5 can
reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _text(c) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("string")


def seeded_hash(seed, *key_parts) -> Column:
    """H(seed, key) with key = the parts joined by ':' as decimal text."""
    key = F.concat_ws(":", *[_text(p) for p in key_parts]) if len(key_parts) > 1 else _text(key_parts[0])
    digest = F.md5(F.concat(_text(seed), F.lit(":"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def seeded_hash_py(seed, key: str) -> float:
    """The same number computed in plain Python, for drivers and tests."""
    import hashlib

    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / TWO_POW_32
