"""Text normalisation helpers shared by the staging, quality and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import MISSING_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """NULL for the empty string and the export's missing-value tokens (exact match)."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def normal_form(c) -> Column:
    """Coded values compare without surrounding spaces and case."""
    return F.lower(F.trim(_col(c)))


def trimmed(c) -> Column:
    return F.trim(_col(c))


def flag_set(c) -> Column:
    """A 1-or-NULL flag is set when its trimmed text parses to the number 1."""
    return F.coalesce(F.trim(_col(c)).try_cast("decimal(18,6)") == F.lit(1), F.lit(False))
