"""Strict parsing and repair of JSON strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.schemas import Fields, to_struct_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_KEY = "_feedlens_seal"


def _wrap_with_sentinel(document: Column | str) -> list[Column]:
    """Return the fragments of a JSON array containing the document followed by a sentinel with its hash.

    Spark stops parsing after one value and ignores trailing content. If the hash is parsed back from the second
    element, the document was exactly one value.
    """
    return [
        F.lit("["),
        document,
        F.lit(f',{{"{_SENTINEL_KEY}":'),
        F.xxhash64(document).cast("string"),
        F.lit("}]"),
    ]


def is_json_object(document: Column | str) -> Column:
    """Return whether the document is exactly one standard JSON object."""
    elements = F.from_json(
        F.concat(*_wrap_with_sentinel(document)),
        f"array<struct<{_SENTINEL_KEY}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.rlike(document, F.lit(r"\A\s*\{")) & F.get(elements, 1)[
        _SENTINEL_KEY
    ].eqNullSafe(F.xxhash64(document))


def parse_json_object(document: Column | str, fields: Fields) -> Column:
    """Parse the document as an object with the given fields, returning a struct of ``value`` and ``clean``.

    ``clean`` is true if the document is exactly one standard JSON value and Spark could convert every field to
    its declared type. A field that fails conversion is null in ``value``; the other fields are unaffected.
    """
    schema = to_struct_ddl(
        {
            "elements": f"array<{to_struct_ddl({**fields, _SENTINEL_KEY: 'bigint'})}>",
            "error": "string",
        }
    )
    parsed = F.from_json(
        F.concat(F.lit('{"elements":'), *_wrap_with_sentinel(document), F.lit("}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        elements = result["elements"]
        is_valid = result["error"].isNull() & F.get(elements, 1)[
            _SENTINEL_KEY
        ].eqNullSafe(F.xxhash64(document))
        return F.struct(F.get(elements, 0).alias("value"), is_valid.alias("clean"))

    return F.get(F.transform(F.array(parsed), unwrap), 0)


def _json_string_regex(word: str) -> str:
    """Build a regex matching ``word`` as a JSON string, allowing a Unicode escape for any character."""
    return '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in word) + '"'


def unquote_literals(document: Column | str, text_keys: Sequence[str]) -> Column:
    """Unquote "null", "true" and "false" in a well-formed JSON document, in objects and arrays at any depth.

    "true" and "false" stay quoted under ``text_keys``, because a tweet's text can be just "true". Keys and longer
    strings are unchanged.
    """
    non_text_key_regex = rf"""[{{,]\s*(?!{"|".join(map(_json_string_regex, text_keys))})"(?:[^"\\]|\\.)*+"\s*:"""
    for literal, prefix in (
        ("null", ":"),
        ("true", non_text_key_regex),
        ("false", non_text_key_regex),
    ):
        pattern = rf"((?:{prefix}|[\[,])\s*){_json_string_regex(literal)}(?=\s*[,\]}}])"
        document = F.regexp_replace(document, pattern, f"$1{literal}")
    return document
