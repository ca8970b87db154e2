"""Document-level text statistics, computed with Spark SQL expressions that need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.expressions import let, safe_divide, with_struct_fields_once

_CONTROL_SPACE = r"\x09-\x0D"
_WINDOW = 5

#: Statistics available as features in rule conditions.
FEATURES = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "upper_case_share",
    "digit_share",
    "doubled_word_share",
    "duplicate_line_share",
    "repeated_word_share",
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` columns and the counts below for each ``text``. All are zero for null or empty text.

    * ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    * ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = F.struct(
        F.array_remove(
            F.split(F.regexp_replace(text, f"[{_CONTROL_SPACE}]", " "), " "), ""
        ).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^ {_CONTROL_SPACE}]")
        ).alias("lines"),
    )
    return with_struct_fields_once(
        documents,
        let(
            tokenized, lambda doc: _compute_statistics(text, doc["words"], doc["lines"])
        ),
    )


def _compute_statistics(text: Column, words: Column, lines: Column) -> Column:
    n_words = F.size(words)
    count_exprs = {
        "n_words": n_words,
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    adjacent_duplicates = F.filter(
        words, lambda word, index: word == F.get(words, index + 1)
    )

    def with_ratios(counts: Column) -> Column:
        ratios = {
            "mean_word_length": safe_divide(counts["word_chars"], n_words),
            "symbols_per_word": safe_divide(counts["n_symbols"], n_words),
            "exclamations_per_word": safe_divide(
                _count_characters(text, "!?"), n_words
            ),
            "upper_case_share": safe_divide(
                _count_characters(text, r"\p{Lu}"), counts["word_chars"]
            ),
            "digit_share": safe_divide(
                _count_characters(text, "0-9"), counts["word_chars"]
            ),
            "doubled_word_share": safe_divide(F.size(adjacent_duplicates), n_words),
            "duplicate_line_share": safe_divide(counts["n_dup_lines"], F.size(lines)),
            "repeated_word_share": safe_divide(counts["n_repeat_words"], n_words),
        }
        return _struct(
            {name: counts[name].cast("long") for name in count_exprs} | ratios
        )

    return let(_struct(count_exprs), with_ratios)


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is much cheaper than sorting strings, so only n-grams with a duplicate hash are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = F.transform(
        F.array_repeat(F.lit(0), F.size(words) - _WINDOW + 1), pack_hash_and_start
    )
    candidates = F.transform(
        _keep_duplicates_by_key(hashes, lambda packed: F.shiftright(packed, 32)),
        resolve_ngram,
    )
    return let(
        F.sort_array(
            _keep_duplicates_by_key(candidates, lambda ngram: ngram["text"])["start"]
        ),
        count_covered,
    )


def _keep_duplicates_by_key(values: Column, key) -> Column:
    """Return the values whose key occurs more than once. The key must be a prefix of the values' sort order."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, index: key(value).isin(
                key(F.get(ordered, index - 1)), key(F.get(ordered, index + 1))
            ),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
