"""Unicode-aware extraction of words, hashtags, mentions and URLs from tweet text.

Each of these extractors returns an array in order of appearance, or null for null input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"


def _prefix_regex(prefix: str) -> str:
    # Java lookbehind counts UTF-16 code units, so a letter outside the BMP needs a lookbehind length of two.
    return f"{prefix}(?<!{_WORD_CHARACTER}{{1,2}}{prefix})"


_WORD = f"({_WORD_CHARACTER}+)"
_HASHTAG = _prefix_regex("#") + _WORD
_MENTION = _prefix_regex("@") + "([A-Za-z0-9_]+)"
_URL = r"(https?://\S+)"


def _extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    # Lowercase after extraction because the lowercase form of Greek sigma depends on where the word ends.
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern)), lambda match: F.lower(match)
    )


def words(text: Column | str) -> Column:
    """Extract lowercased sequences of letters, marks, numbers and underscores, keeping duplicates."""
    return _extract_lowercase_matches(text, _WORD)


def has_words(text: Column | str) -> Column:
    """Return whether the text contains at least one word, as defined by :func:`words`."""
    return F.rlike(text, F.lit(_WORD_CHARACTER))


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercased words following a ``#`` that is not preceded by a word character."""
    return F.array_distinct(_extract_lowercase_matches(text, _HASHTAG))


def mentions(text: Column | str) -> Column:
    """Extract distinct lowercased handles following an ``@``, ignoring email addresses."""
    return F.array_distinct(_extract_lowercase_matches(text, _MENTION))


def urls(text: Column | str) -> Column:
    """Extract distinct HTTP(S) URLs verbatim, each ending at the next whitespace."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_URL)))


def remove_hashtags(text: Column | str) -> Column:
    """Replace each hashtag with a space."""
    return F.regexp_replace(text, _HASHTAG, " ")


def extract_client_name(source: Column | str) -> Column:
    """Extract the posting client's name by stripping HTML tags from the ``source`` column."""
    return F.regexp_replace(source, "<[^>]*>", "")
