"""Build the lookup tables that serve as secondary indexes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import hashtags, mentions, urls, words
from feedlens.functions.times import utc_day
from feedlens.operators.joins import can_broadcast, find_hot_keys, salted_join
from feedlens.operators.ordering import (
    collect_in_rank_order,
    partition_by_range,
    top_per_group,
)
from feedlens.operators.versions import current_tweets
from feedlens.schemas import DOCUMENT_AUTHOR

WORD_BLOCK_SIZE = 1000
LONGEST_PREFIX = 4

# Flush a run of buffered batches once it holds at least this many word occurrences.
_RUN_USES = 1 << 20


def explode_entities(tweets: DataFrame, *kept: str) -> DataFrame:
    """Explode each row's distinct hashtags, mentions and URLs into ``kind`` and ``value``, plus ``kept`` columns."""
    entity_cols = {
        "hashtag": hashtags("text"),
        "mention": mentions("text"),
        "url": urls("text"),
    }
    # explode_outer stops Spark from inferring a non-empty filter that would parse each text a second time.
    return (
        tweets.withColumns(entity_cols)
        .unpivot(list(kept), list(entity_cols), "kind", "found")
        .select(*kept, "kind", F.explode_outer("found").alias("value"))
        .filter("value IS NOT NULL")
    )


def build_entity_index_entries(tweets: DataFrame) -> DataFrame:
    """Return one row per tweet, ``kind`` and ``value``, with its earliest and latest ``created_at``."""
    return (
        explode_entities(tweets, "tweet_id", "created_at")
        .groupBy("tweet_id", "kind", "value")
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )


def to_tweet_documents(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich current tweets with ``author`` (null if unknown) and sorted ``hashtags``, ``mentions`` and ``urls``."""
    authors = users.select("user_id", F.struct(*DOCUMENT_AUTHOR).alias("author"))
    entity_cols = {
        "hashtags": hashtags("text"),
        "mentions": mentions("text"),
        "urls": urls("text"),
    }
    sorted_entities = {
        name: F.coalesce(F.sort_array(values), F.array())
        for name, values in entity_cols.items()
    }
    # Detect hot keys before deduplication: the stored rows show the same skew, and one column is cheap to scan.
    hot_keys = {} if can_broadcast(authors) else find_hot_keys(tweets, "user_id")
    return salted_join(
        current_tweets(tweets), authors, "user_id", "left", hot_keys
    ).withColumns(sorted_entities)


def build_posting_blocks(
    current: DataFrame, block_size: int = WORD_BLOCK_SIZE
) -> DataFrame:
    """Build an inverted index of ``current`` tweets: blocks of ascending ``tweet_ids`` per ``word`` and ``day``.

    Tweets are sorted and split into runs, which bounds the length of each partial posting list. The lists are
    shuffled once by word and day, and a running sum of their lengths determines the block boundaries.
    """
    with_day = current.select(utc_day("created_at").alias("day"), "tweet_id", "text")
    tokenized = partition_by_range(with_day, ["day", "tweet_id"]).select(
        "day", "tweet_id", words("text").alias("words")
    )
    postings = _collect_postings_by_run(tokenized).withColumn(
        "length", F.size(F.array_distinct("uses"))
    )
    offset = F.sum("length").over(
        Window.partitionBy("word", "day").orderBy(F.col("uses")[0])
    ) - F.col("length")
    segments = _split_at_block_boundaries(
        postings.withColumn("earlier", offset), block_size
    )
    return segments.groupBy("word", "day", "block_no").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sort_array(F.flatten(F.collect_list("ids"))).alias("tweet_ids"),
    )


def _collect_postings_by_run(sorted_tweets: DataFrame) -> DataFrame:
    """Collect sorted IDs, one per occurrence, as ``uses`` per ``word``, ``day`` and run of a task's adjacent tweets."""

    def invert_run(run: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(run).group_by(["word", "day"], use_threads=False)
        postings = groups.aggregate([("tweet_id", "list")]).select(
            ["word", "day", "tweet_id_list"]
        )
        return postings.rename_columns(["word", "day", "uses"]).to_batches()

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = []
        for batch in batches:
            row_indices = np.arange(len(batch)).repeat(
                batch["words"].value_lengths().fill_null(0)
            )
            run.append(
                batch.drop_columns("words")
                .take(row_indices)
                .append_column("word", batch["words"].flatten())
            )
            if sum(map(len, run)) >= _RUN_USES:
                yield from invert_run(run)
                run = []
        if run:
            yield from invert_run(run)

    postings = sorted_tweets.mapInArrow(
        invert_partition, "word string, day date, uses array<bigint>"
    )
    return postings.withColumn("uses", F.sort_array("uses"))


def _split_at_block_boundaries(postings: DataFrame, size: int) -> DataFrame:
    """Split each sorted ``uses`` array at block boundaries, given its offset in distinct IDs (``earlier``)."""
    # A segment's occurrences span from the first position of its first ID to that of the next segment's first ID.
    occurrences = "coalesce(array_position(uses, get(ids, stop)), size(uses) + 1) - array_position(uses, ids[start])"
    segment = f"struct({occurrences} AS occurrences, slice(ids, start + 1, stop - start) AS ids)"
    return (
        postings.withColumn("ids", F.array_distinct("uses"))
        .selectExpr(
            "*",
            f"explode(sequence(earlier div {size}, (earlier + length - 1) div {size})) AS block",
        )
        .selectExpr(
            "*",
            f"int(greatest(block * {size} - earlier, 0)) AS start",
            f"int(least((block + 1) * {size} - earlier, length)) AS stop",
        )
        .selectExpr(
            "word", "day", "int(block + 1) AS block_no", f"inline(array({segment}))"
        )
    )


def build_name_prefix_index(users: DataFrame, limit: int = 10) -> DataFrame:
    """Return the user count and most-followed users for each word prefix in a name or handle."""
    prefixes_expr = f"""array_distinct(flatten(transform(terms, term ->
        transform(sequence(1, {LONGEST_PREFIX}), length -> left(term, length)))))"""
    user_prefixes = users.select(
        "user_id",
        "followers_count",
        words(F.concat_ws(" ", "name", "screen_name")).alias("terms"),
    ).selectExpr("user_id", "followers_count", f"explode({prefixes_expr}) AS prefix")
    top_users = top_per_group(
        user_prefixes, "prefix", [F.desc("followers_count"), "user_id"], limit
    )
    top_user_ids = top_users.groupBy("prefix").agg(
        collect_in_rank_order("user_id").alias("top_user_ids")
    )
    return (
        user_prefixes.groupBy("prefix")
        .agg(F.count("*").alias("user_count"))
        .join(top_user_ids, "prefix")
    )
