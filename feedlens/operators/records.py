"""Extract table rows from parsed feed lines. Every function takes the output of ``parse_lines``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ordering import get_last_per_key


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that are complete statuses."""
    return parsed.filter("valid")


def get_retweet_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines that embed a complete original tweet."""
    return parsed.filter("valid AND tweet.retweet_id IS NOT NULL")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "reason", "raw_line"
    )


def extract_statuses(
    parsed: DataFrame, *, include_originals: bool = False
) -> DataFrame:
    """Return one row per status, with its ``tweet``, ``author`` and ``origin`` (``line`` or ``embedded``).

    An embedded original sorts just before its retweet by ``arrival``, so the top-level status counts as newer.
    """
    lines = get_valid_lines(parsed)
    if not include_originals:
        return lines.selectExpr(
            "line_id", "file_name", "arrival", "'line' AS origin", "tweet", "author"
        )
    statuses_sql = """inline(array(struct(1 AS turn, 'line' AS origin, tweet, author),
                           struct(0 AS turn, 'embedded' AS origin, original AS tweet, original_author AS author)))"""
    return (
        lines.selectExpr(
            "line_id", "file_name", "arrival", "tweet.retweet_id", statuses_sql
        )
        .filter("origin = 'line' OR retweet_id IS NOT NULL")
        .selectExpr(
            "line_id",
            "file_name",
            "struct(arrival, turn) AS arrival",
            "origin",
            "tweet",
            "author",
        )
    )


def extract_tweets(parsed: DataFrame, *, include_originals: bool = False) -> DataFrame:
    """Return each status's tweet with its lineage columns. Duplicates are kept."""
    statuses = extract_statuses(parsed, include_originals=include_originals)
    return statuses.select("tweet.*", "origin", "file_name", "line_id", "arrival")


def extract_profiles(
    parsed: DataFrame, *, include_originals: bool = False
) -> DataFrame:
    """Return each status's author snapshot with its lineage columns. Duplicates are kept."""
    statuses = extract_statuses(parsed, include_originals=include_originals)
    return statuses.select("author.*", "origin", "file_name", "line_id", "arrival")


def get_latest_profiles(
    parsed: DataFrame, *, include_originals: bool = False
) -> DataFrame:
    """Return each user's latest snapshot by arrival (not event time) and top-level status count, ``lines_seen``."""
    profiles = extract_profiles(parsed, include_originals=include_originals)
    return get_last_per_key(
        profiles,
        "user_id",
        "arrival",
        F.expr("count_if(origin = 'line') AS lines_seen"),
    )


def count_lines_per_file(parsed: DataFrame) -> DataFrame:
    """Count the total, blank and rejected lines in each file."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        F.count_if(~F.col("valid") & F.col("reason").isNull()).alias("blank_lines"),
        F.count("reason").alias("rejected_lines"),
    )
