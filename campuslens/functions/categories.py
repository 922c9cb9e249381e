"""Ordered categories: sort order given by a list of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Class-size bands, smallest first.
CLASS_SIZE_BANDS = ("-", "2-9", "10-19", "20-29", "30-39", "40-49", "50-99", "100+")

# Degree levels from highest to lowest priority when one row per student must be chosen.
DEGREE_PRIORITY = ("DOCT", "MAST", "EDS", "CERT", "SP")

# Undergraduate class years, lowest first.
GROUP_YEARS = ("First-Year", "Second-Year", "Third-Year", "Fourth-Year")


def category_rank(c: str | Column, levels: Sequence, unknown_last: bool = True,
                  null_with_unknown: bool = False) -> Column:
    """1-based position of the value in ``levels``.

    A value outside the list ranks after every listed value and a null after
    that, so sorting ascending on the rank never loses rows (unknown values are
    kept, not nulled).  With ``unknown_last=False`` unlisted values give null.
    """
    c = col_(c)
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), c).cast("int")
    if not unknown_last:
        return F.when(pos > 0, pos)
    n = len(levels)
    return (F.when(c.isNull(), F.lit(n + 1 if null_with_unknown else n + 2))
            .when(pos == 0, F.lit(n + 1))
            .otherwise(pos))


def level_at(rank: str | Column, levels: Sequence) -> Column:
    """Inverse of :func:`category_rank` for listed values; null for a null or unlisted rank.

    The index is guarded explicitly: ``element_at`` with a null index must not be
    relied on to give null.
    """
    r = col_(rank).cast("int")
    return F.when(r.between(1, len(levels)), F.element_at(F.array(*[F.lit(v) for v in levels]), r))
