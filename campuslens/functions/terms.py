"""Academic terms and years.

A term description reads ``<year> <season>`` (``2024 Fall``); a term code is
``1`` + two-digit year + month, where the month is 2 (Spring), 6 (Summer) or
8 (Fall), e.g. 1248.  Aid years are labelled by academic year: 2024 is
``23-24`` with code ``2324``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Season order within a calendar year, and the month digit used in term codes.
SEASONS = ("Spring", "Summer", "Fall")
SEASON_MONTH = {"Spring": 2, "Summer": 6, "Fall": 8}


def term_year(desc: str | Column) -> Column:
    """First four characters as an integer, null when they are not digits."""
    head = F.substring(col_(desc), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def season_rank(desc: str | Column) -> Column:
    """1 Spring, 2 Summer, 3 Fall, null for anything else."""
    season = F.trim(F.substring(col_(desc), 6, 100))
    return (F.when(season == "Spring", F.lit(1))
            .when(season == "Summer", F.lit(2))
            .when(season == "Fall", F.lit(3)))


def term_ordinal(desc: str | Column) -> Column:
    """Sortable number for a term description: year * 10 + season rank."""
    return term_year(desc) * F.lit(10) + season_rank(desc)


def term_code_of(desc: str | Column) -> Column:
    """Term code implied by a ``<year> <season>`` description, null if malformed."""
    d = col_(desc)
    ok = d.rlike(r"^[0-9]{4} (Spring|Summer|Fall)$")
    month = (F.when(d.endswith("Spring"), F.lit("2"))
             .when(d.endswith("Summer"), F.lit("6"))
             .when(d.endswith("Fall"), F.lit("8")))
    return F.when(ok, F.concat(F.lit("1"), F.substring(d, 3, 2), month).cast("int"))


def term_code_year(code: str | Column) -> Column:
    """Calendar year of a term code: 1248 -> 2024."""
    return F.lit(2000) + (col_(code) / F.lit(10)).cast("int") % F.lit(100)


def academic_year_label(aid_year: str | Column) -> Column:
    """2024 -> '23-24'."""
    y = col_(aid_year)
    return F.concat(F.lpad(((y - 1) % 100).cast("string"), 2, "0"), F.lit("-"),
                    F.lpad((y % 100).cast("string"), 2, "0"))


def academic_year_code(aid_year: str | Column) -> Column:
    """2024 -> '2324'."""
    y = col_(aid_year)
    return F.concat(F.lpad(((y - 1) % 100).cast("string"), 2, "0"),
                    F.lpad((y % 100).cast("string"), 2, "0"))


def academic_year_code_from_name(name: str | Column) -> Column:
    """'AY2019-20' -> '1920'."""
    n = col_(name)
    m = F.regexp_extract(n, r"(\d{2})(\d{2})-(\d{2})", 0)
    return F.when(m != "", F.concat(F.regexp_extract(n, r"\d{2}(\d{2})-(\d{2})", 1),
                                   F.regexp_extract(n, r"\d{2}(\d{2})-(\d{2})", 2)))


def years_between(start_desc: str | Column, year: str | Column) -> Column:
    """Year of a term description minus a year: '2024 Fall' and 2022 -> 2."""
    return term_year(start_desc) - col_(year)
