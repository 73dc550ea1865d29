"""Portable seeded hashes.

Random choices (splits, samples, cold-start items, shuffles) are keyed by
the MD5 of the seed and the row's key joined by ':', so they do not depend
on partitioning or task order and can be recomputed anywhere, including
in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed, *parts: Column) -> Column:
    """Lower-case hex MD5 of ``seed`` and ``parts`` joined by ':'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def hash60(seed, *parts: Column) -> Column:
    """First 15 hex digits of :func:`seeded_md5` as a non-negative bigint."""
    return F.conv(F.substring(seeded_md5(seed, *parts), 1, 15), 16, 10).cast("bigint")


def unit_uniform(seed, *parts: Column) -> Column:
    """:func:`hash60` scaled to [0, 1)."""
    return hash60(seed, *parts) / F.lit(float(16 ** 15))
