r"""Wildcard matching for search patterns, given as a literal or a column.

Patterns are unanchored and case-sensitive. ``%`` matches any sequence of characters, ``_`` matches
a single code point, and ``\`` escapes the next character (a trailing backslash is literal).

``LIKE`` is not used because it raises on an invalid escape, and because its backtracking lets one pattern
with many ``%`` stall a task on a long text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LITERAL_RUN = r"(?:\\.?|[^\\%_])*+"
_LAZY_SKIP_PREFIX = "(?>.*?"


def _replace_unescaped(text: Column, wildcard: str, replacement: str) -> Column:
    return F.regexp_replace(
        text, rf"(?s)\G((?:\\.|[^\\{wildcard}])*+){wildcard}", "$1" + replacement
    )


def _like_to_regex(pattern: Column) -> Column:
    # Unescape letters and digits and escape punctuation so the regex matches them literally.
    body = F.regexp_replace(pattern, r"(?s)\\([A-Za-z0-9])|(\\.)", "$1$2")
    body = F.regexp_replace(body, r"(?s)\\(.)|([\p{Punct}&&[^%_]])", r"\\$1$2")
    body = _replace_unescaped(body, "_", ".")
    # Use atomic groups to avoid backtracking: the earliest match of each %-delimited segment is always optimal.
    body = _replace_unescaped(body, "%", ")" + _LAZY_SKIP_PREFIX)
    return F.concat(F.lit(r"(?s)\A" + _LAZY_SKIP_PREFIX), body, F.lit(")"))


def prepare_pattern(pattern: Column) -> Column:
    """Preprocess a pattern for :func:`matches`, so the work is done once per pattern instead of once per text.

    ``literal`` is a substring that every matching text contains. ``regex`` is null if the substring check suffices.
    """
    first_literal = F.regexp_extract(pattern, rf"(?s)\A[%_]*+({_LITERAL_RUN})", 1)
    has_wildcard = ~pattern.rlike(rf"(?s)\A{_LITERAL_RUN}\z")
    return F.struct(
        F.regexp_replace(first_literal, r"(?s)\\(.)", "$1").alias("literal"),
        F.when(has_wildcard, _like_to_regex(pattern)).alias("regex"),
    )


def matches(text: Column, prepared_pattern: Column) -> Column:
    """Return whether ``text`` matches a pattern from :func:`prepare_pattern`, or null if ``text`` is null."""
    regex = prepared_pattern["regex"]
    return text.contains(prepared_pattern["literal"]) & (
        regex.isNull() | F.rlike(text, regex)
    )
