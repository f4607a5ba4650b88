"""Reproducible uniform draws hashed from a row key.

Spark's seeded samplers depend on partitioning, so the same seed can draw
different rows on a different cluster. A draw hashed from
``'<purpose>:<seed>:<key>'`` gives the same value for the same row
everywhere, keeps repeated copies of a row together, and differs per
purpose so that a sample and a split do not line up.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# 2^52: the first 13 hex digits of an MD5 digest are 52 bits.
TWO_POW_52 = 4503599627370496.0
DEFAULT_SEED = 42


def uniform_draw(purpose: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """u in [0, 1): first 13 hex digits of md5('<purpose>:<seed>:<key>') / 2^52."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{purpose}:{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def split_cuts(test_size: float = 0.2, val_size: float = 0.1) -> tuple[float, float]:
    """Test takes the first share; validation takes its share of the remainder."""
    return test_size, round(test_size + val_size * (1.0 - test_size), 12)


def split_label(u: Column, test_size: float = 0.2, val_size: float = 0.1) -> Column:
    """'test' below the test cut, 'val' below the validation cut, else 'train'."""
    t, v = split_cuts(test_size, val_size)
    return F.when(u < F.lit(t), "test").when(u < F.lit(v), "val").otherwise("train")

