"""Text cleaning and value mapping as Column expressions (all JVM-side)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping: every Unicode White_Space
# character plus the information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
_ALL_WS_PATTERN = rf"(?U){_WS}+"

EN_DASH = "–"
CURLY_APOSTROPHES = "‘’"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(col_(c), _STRIP_PATTERN, "")


def is_blank(c: str | Column) -> Column:
    """True when the value is null or holds only white space."""
    c = col_(c)
    return c.isNull() | (F.regexp_replace(c, _ALL_WS_PATTERN, "") == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~is_blank(c), c)


def norm_key(c: str | Column) -> Column:
    """Matching key: stripped and lower-cased, null when empty."""
    s = F.lower(strip_text(c))
    return F.when(s != F.lit(""), s)


def email_login(email_norm: str | Column) -> Column:
    """The part of a normalised e-mail address before '@'."""
    e = col_(email_norm)
    return F.when(e.contains("@"), F.substring_index(e, "@", 1)).otherwise(e)


def fold_punctuation(c: str | Column) -> Column:
    """En dashes become hyphens and curly apostrophes straight ones."""
    return F.translate(col_(c), EN_DASH + CURLY_APOSTROPHES, "-''")


def normalize_text(c: str | Column) -> Column:
    """Lower-cased, stripped text with dashes and apostrophes folded."""
    return strip_text(F.lower(fold_punctuation(c)))


def _map_literal(mapping: Mapping) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def map_values(c: str | Column, mapping: Mapping) -> Column:
    """Dictionary lookup; null when the value is not a key."""
    return F.try_element_at(_map_literal(mapping), col_(c))


def recode(c: str | Column, mapping: Mapping) -> Column:
    """Replace listed values and pass every other value through."""
    c = col_(c)
    return F.coalesce(F.try_element_at(_map_literal(mapping), c), c)


def flag(predicate: Column, yes: str = "Y", no: str = "N") -> Column:
    """Two-valued label; a null predicate gives ``no``."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))


def classify_sets(c: str | Column, classes: Mapping[str, Iterable]) -> Column:
    """Label of the first value list that contains the value, else null."""
    c = col_(c)
    expr = None
    for label, values in classes.items():
        cond = c.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def classify_keywords(c: str | Column, rules: Mapping[str, Iterable[str]], default=None) -> Column:
    """Label of the first rule with a keyword contained in the lower-cased text."""
    low = F.lower(col_(c))
    expr = None
    for label, words in rules.items():
        cond = None
        for w in words:
            hit = low.contains(w.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def extract(c: str | Column, pattern: str, group: int = 1) -> Column:
    """First regex group, null when the pattern does not match."""
    c = col_(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def not_equal_keep_null(c: str | Column, value) -> Column:
    """Inequality that keeps null rows, as a filter on a list export would."""
    return ~col_(c).eqNullSafe(F.lit(value))


def not_in_keep_null(c: str | Column, values: Iterable) -> Column:
    """Negated membership that keeps null rows."""
    return ~F.coalesce(col_(c).isin(list(values)), F.lit(False))


def part(c: str | Column, sep: str, n: int) -> Column:
    """The n-th (1-based) piece of the text split on ``sep``; empty when there are fewer pieces."""
    return F.split_part(col_(c), F.lit(sep), F.lit(n))
