"""Parse raw feed lines into typed tweets and profiles, with a reason for every rejected line.

A single typed parse validates most lines. It leaves two ambiguities: a null may be a missing key, and a string
such as "7" may have been a number. Only lines with such a value are parsed again with VARIANT leaf fields, which
distinguish these cases at several times the cost.

The checks on each line's 48 fields are generated as SQL, which is much faster to build than Column expressions.
"""

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json_text import (
    is_json_object,
    parse_json_object,
    unquote_literals,
)
from feedlens.functions.times import parse_feed_time
from feedlens.schemas import (
    FEED_TEXT_KEYS,
    FEED_TWEET,
    FEED_USER,
    TWEETS,
    USERS,
    Fields,
    to_struct_ddl,
)

# The type of each status field by path, and the paths that need special handling.
_FIELD_TYPES = FEED_TWEET | {f"user.{key}": dtype for key, dtype in FEED_USER.items()}
_ID_PATHS = ("id", "user.id")
_TIMESTAMP_PATHS = ("created_at", "user.created_at")
_OPTIONAL_PATHS = ("user.location", "user.description")
_REQUIRED_PATHS = [path for path in _FIELD_TYPES if path not in _OPTIONAL_PATHS]

# The source path for each column of the tweet and user tables.
_TWEET_PATHS = {name: name for name in TWEETS if name != "retweet_id"} | {
    "tweet_id": "id",
    "user_id": "user.id",
}
_PROFILE_PATHS = {name: f"user.{name}" for name in USERS} | {
    "user_id": "user.id",
    "profile_picture": "user.profile_image_url_https",
}

# Path prefixes of the top-level status and the embedded status.
_OWN, _EMBEDDED = "", "retweeted_status."

_JSON_LIKE_PATTERN = r"\A(?:[\[{]|(?:true|false|[-0-9][-+0-9.eE]*)\z)"


def _build_record_schema(tweet_fields: Fields, user_fields: Fields) -> Fields:
    status_fields = {**tweet_fields, "user": to_struct_ddl(user_fields)}
    return {**status_fields, "retweeted_status": to_struct_ddl(status_fields)}


# Optional fields are null too often to justify a second parse, so they are parsed as variants up front.
_TYPED_RECORD_SCHEMA = _build_record_schema(
    FEED_TWEET, FEED_USER | {"location": "variant", "description": "variant"}
)
_VARIANT_RECORD_SCHEMA = _build_record_schema(
    dict.fromkeys(FEED_TWEET, "variant"), dict.fromkeys(FEED_USER, "variant")
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate feed lines, returning one row per input row.

    ``lines`` has ``line_id``, ``file_name`` and ``raw_line``. Order is defined by an ``arrival`` column, which
    defaults to ``line_id``. The result keeps these four columns (``raw_line`` for rejected lines only) and adds:

    * ``valid``: whether the line is a complete status. A line that is neither valid nor rejected is blank.
    * ``reason``: the rejection reason: ``not_object``, ``missing_key``, ``bad_time`` or ``bad_value``.
    * ``tweet`` and ``author``: a valid line's rows for the tweet and user tables.
    * ``original`` and ``original_author``: the same for the embedded status. They are meaningful only where
      ``tweet.retweet_id`` is set; a line with an invalid embedded status is treated as a regular tweet.
    """
    return _parse(lines, "raw_line")


def parse_quoted_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like :func:`parse_lines`, for a producer that quotes "null", "true" and "false".

    An extra ``repaired`` column flags lines that are valid only after unquoting. A line that is still
    rejected keeps its original text.
    """
    # Unquoting cannot add a key or fix a timestamp, so only a type mismatch can have been repaired.
    schema_error = _bind_variants_sql(
        "raw_line", _schema_error_sql("variants.", _FIELD_TYPES)
    )
    prepared = lines.withColumn("unquoted", unquoted_line("raw_line"))
    prepared = prepared.withColumn(
        "was_mistyped", F.expr(f"unquoted <> raw_line AND {schema_error} IS NOT NULL")
    )
    parsed = _parse(prepared, "unquoted", "was_mistyped")
    return parsed.withColumn("repaired", F.col("valid") & F.col("was_mistyped")).drop(
        "was_mistyped"
    )


def unquoted_line(line: Column | str) -> Column:
    """Unquote the JSON literals in a feed line. Lines that are not JSON objects are returned unchanged."""
    may_need_repair = F.rlike(line, F.lit(r'"(?:null|true|false)"|\\u00[67]'))
    repaired = F.when(
        may_need_repair & is_json_object(line), unquote_literals(line, FEED_TEXT_KEYS)
    )
    return F.coalesce(repaired, line)


def _parse(lines: DataFrame, text: str, *extra_cols: str) -> DataFrame:
    parse_cols, validation_cols = _build_parse_columns(text)
    reason = rf"if({_validation_error_sql(_OWN)} IS NOT NULL AND raw_line RLIKE '[^ \t]', {_validation_error_sql(_OWN)}, NULL)"
    retweet_id = f"if({_validation_error_sql(_EMBEDDED)} IS NULL, read.value.{_EMBEDDED}id, NULL)"
    # The generator blocks predicate pushdown, which would otherwise duplicate the JSON parsing in every predicate.
    parsed_sql = f"""inline(array(struct(
        if({reason} IS NULL, NULL, raw_line) AS raw_line,
        {reason} AS reason,
        {_validation_error_sql(_OWN)} IS NULL AS valid,
        struct({_columns(_OWN, _TWEET_PATHS)}, {retweet_id} AS retweet_id) AS tweet,
        struct({_columns(_OWN, _PROFILE_PATHS)}) AS author,
        struct({_columns(_EMBEDDED, _TWEET_PATHS)}, CAST(NULL AS bigint) AS retweet_id) AS original,
        struct({_columns(_EMBEDDED, _PROFILE_PATHS)}) AS original_author)))"""
    arrival = "arrival" if "arrival" in lines.columns else "line_id AS arrival"
    return (
        lines.withColumns(parse_cols)
        .withColumns(validation_cols)
        .selectExpr("line_id", "file_name", arrival, *extra_cols, parsed_sql)
    )


@cache
def _build_parse_columns(text: str) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the parse and validation columns. Cached because they are slow to build and used in every micro-batch."""
    timestamps = {
        _get_time_column_name(prefix, path): parse_feed_time(
            f"read.value.{prefix}{path}"
        )
        for prefix in (_OWN, _EMBEDDED)
        for path in _TIMESTAMP_PATHS
    }
    return {"read": parse_json_object(text, _TYPED_RECORD_SCHEMA)}, {
        "shape_defects": _get_schema_errors(text),
        **timestamps,
    }


def _get_schema_errors(text: str) -> Column:
    """Return an array of the key or type errors, if any, of the top-level and embedded statuses."""
    is_provably_valid = F.expr(
        f"""read.clean AND {_is_provably_valid_sql(f"read.value.{_OWN}")}
            AND (read.value.retweeted_status IS NULL OR {_is_provably_valid_sql(f"read.value.{_EMBEDDED}")})"""
    )
    errors_sql = ", ".join(
        _schema_error_sql(f"variants.{prefix}", _FIELD_TYPES)
        for prefix in (_OWN, _EMBEDDED)
    )
    variant_errors = F.expr(_bind_variants_sql(text, f"array({errors_sql})"))
    return (
        F.when(is_provably_valid, None)
        .when(is_json_object(text), variant_errors)
        .otherwise(F.lit(["not_object"]))
    )


def _is_provably_valid_sql(prefix: str) -> str:
    """Build a SQL predicate for whether the typed parse alone proves all keys are present and correctly typed."""
    not_null_checks = (f"{prefix}{path} IS NOT NULL" for path in _REQUIRED_PATHS)
    string_paths = (
        path
        for path in _REQUIRED_PATHS
        if _FIELD_TYPES[path] == "string" and path not in _TIMESTAMP_PATHS
    )
    string_checks = (
        f"{prefix}{path} NOT RLIKE r'{_JSON_LIKE_PATTERN}'" for path in string_paths
    )
    return " AND ".join(
        [
            *not_null_checks,
            *string_checks,
            f"{_schema_error_sql(prefix, _OPTIONAL_PATHS)} IS NULL",
        ]
    )


def _bind_variants_sql(text: str, expression: str) -> str:
    """Bind ``variants`` in a SQL expression to the variant parse, which runs only if the expression is evaluated."""
    return f"transform(array(from_json({text}, '{to_struct_ddl(_VARIANT_RECORD_SCHEMA)}')), variants -> {expression})[0]"


def _schema_error_sql(prefix: str, paths: Collection[str]) -> str:
    """Build SQL that returns ``missing_key`` for an absent required variant, else ``bad_value`` for a type mismatch."""
    fields = ", ".join(f"{prefix}{path}" for path in paths)
    allowed_types = ", ".join(
        f"'{','.join(_get_allowed_types(path))}'" for path in paths
    )
    return f"""array_max(zip_with(array({fields}), array({allowed_types}), (leaf, allowed) ->
        CASE WHEN find_in_set(coalesce(schema_of_variant(leaf), 'ABSENT'), allowed) > 0 THEN NULL
             WHEN leaf IS NULL THEN 'missing_key' ELSE 'bad_value' END))"""


def _get_allowed_types(path: str) -> list[str]:
    declared_type = _FIELD_TYPES[path].upper()
    if path in _ID_PATHS:
        return [declared_type]
    return (
        [declared_type, "VOID", "ABSENT"]
        if path in _OPTIONAL_PATHS
        else [declared_type, "VOID"]
    )


def _validation_error_sql(prefix: str) -> str:
    """Build SQL that returns a status's first validation error, or null if it is valid."""
    schema_error = f"get(shape_defects, {(_OWN, _EMBEDDED).index(prefix)})"
    has_null_time = " OR ".join(
        f"{_get_time_column_name(prefix, path)} IS NULL" for path in _TIMESTAMP_PATHS
    )
    return f"if(coalesce({schema_error}, 'bad_value') = 'bad_value' AND ({has_null_time}), 'bad_time', {schema_error})"


def _get_time_column_name(prefix: str, path: str) -> str:
    return f"time_{prefix}{path}".replace(".", "_")


def _columns(prefix: str, paths: Mapping[str, str]) -> str:
    def build_field_sql(path: str) -> str:
        field = f"read.value.{prefix}{path}"
        if path in _OPTIONAL_PATHS:
            return f"if({field} IS NULL, '', try_cast({field} AS string))"
        return (
            _get_time_column_name(prefix, path) if path in _TIMESTAMP_PATHS else field
        )

    return ", ".join(
        f"{build_field_sql(path)} AS {column}" for column, path in paths.items()
    )
