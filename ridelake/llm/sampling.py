"""Bounded samples of rows for training a model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def picked(size: int, count: int | Column, *key: str) -> Column:
    """Whether a row belongs to a random sample of about ``size`` of ``count`` rows.

    A row's ``key`` is hashed, and the hash must lie in the share of all hashes that gives
    the wanted size. Every partition decides alone, so only the sample itself is moved,
    however many rows and partitions there are. Equal keys are picked together.
    """
    share = F.lit(float(size)) / F.greatest(F.lit(count) if isinstance(count, int) else count, F.lit(1))
    return F.xxhash64(F.lit("sample"), *key) / F.lit(2.0**64) + 0.5 <= share
