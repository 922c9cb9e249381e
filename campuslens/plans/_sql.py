"""Fragments shared by the DuckDB expected-result SQL of the reports."""

# White space removed by stripping: Unicode White_Space plus U+001C..U+001F.
WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def strip(expr: str) -> str:
    """DuckDB expression stripping leading and trailing white space of ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def blank(expr: str) -> str:
    """DuckDB predicate: null or only white space."""
    return f"({expr} IS NULL OR regexp_replace({expr}, '{WS}+', '', 'g') = '')"


def norm(expr: str) -> str:
    """DuckDB matching key: stripped, lower-cased, null when empty."""
    return f"nullif(lower({strip(expr)}), '')"
