"""Individual import and search steps, exposed as queries so that each step's output can be inspected."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import parse_feed_time
from feedlens.jobs.importing import merge_feed
from feedlens.jobs.indexing import TweetsByDay
from feedlens.jobs.saved_searches import SavedSearches
from feedlens.jobs.searching import cached_tables
from feedlens.operators import drilldown
from feedlens.operators.display import with_defaults, with_flags
from feedlens.operators.indexes import explode_entities
from feedlens.operators.joins import lookup_join
from feedlens.operators.parsing import parse_lines, unquoted_line
from feedlens.operators.records import (
    get_latest_profiles,
    extract_profiles,
    extract_statuses,
    extract_tweets,
    get_valid_lines,
)
from feedlens.operators.search import (
    PAGE_SIZE,
    RESULT_AUTHOR_COLUMNS,
    RESULT_TWEET_COLUMNS,
    SearchSpec,
    paginate_hits,
    find_authors,
    find_hits,
    find_hits_with_authors,
    prepare_users_for_join,
    search,
    get_top_hits,
    with_typed_times,
)
from feedlens.plans.importing import get_dataset_key, open_tweet_database
from feedlens.plans.sandbox import Sandbox, read_archived_lines, parse_archive
from feedlens.plans.searching import BY_AUTHOR, open_data_store
from feedlens.schemas import METRICS, TWEETS, USERS
from feedlens.sources.dataset import read_table, read_tables, get_table_path
from feedlens.sources.documents import UserDocuments
from feedlens.workspace import materialize, new_scratch_path


def _read_tweets_and_users(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "tweets", "users")


def _read_default_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_hits(read_table(spark, data_dir, "tweets"), SearchSpec())


def _read_raw_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_created_at = F.get_json_object("raw_line", "$.created_at")
    return read_archived_lines(spark, data_dir).select(
        "line_id", raw_created_at.alias("created_at")
    )


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the feed files as ``tweet`` and ``author`` structs."""
    return get_valid_lines(
        parse_lines(Sandbox(spark, data_dir).feed().read(spark))
    ).select("tweet", "author")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's validation outcome: ``valid``, ``blank`` or the rejection reason."""
    outcome = "coalesce(reason, if(valid, 'valid', 'blank')) AS outcome"
    return parse_archive(spark, data_dir).selectExpr("line_id", outcome)


def parse_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's raw timestamp string and its parsed value, which is null if invalid."""
    return _read_raw_feed_times(spark, data_dir).withColumn(
        "instant", parse_feed_time("created_at")
    )


def normalize_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace quoted literals with JSON literals in every feed line."""
    return read_archived_lines(spark, data_dir).withColumn(
        "raw_line", unquoted_line("raw_line")
    )


def project_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tweet row from each valid line."""
    return extract_tweets(parse_archive(spark, data_dir)).select("line_id", *TWEETS)


def project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user row from each valid line."""
    return extract_profiles(parse_archive(spark, data_dir)).select("line_id", *USERS)


def link_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retweeted tweet's ID for each valid line, or null if no complete original is embedded."""
    return extract_tweets(parse_archive(spark, data_dir)).select(
        "line_id", "tweet_id", "retweet_id"
    )


def extract_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the original tweet and author embedded in each retweet."""
    statuses = extract_statuses(parse_archive(spark, data_dir), include_originals=True)
    return statuses.filter("origin = 'embedded'").select("line_id", "tweet", "author")


def latest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest profile, taken from their last feed line."""
    return get_latest_profiles(parse_archive(spark, data_dir)).select(*USERS)


def sink_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each feed author's latest profile and return the user table with source line IDs."""
    users = Sandbox(spark, data_dir, users=True).store.users
    users.upsert(get_latest_profiles(parse_archive(spark, data_dir)))
    return users.read().select(*USERS, "line_id")


def sink_tweets_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's tweets to a new JDBC table in a single load and read them back."""
    table = open_tweet_database(spark, f"feed_{get_dataset_key(data_dir)}")
    table.append(
        materialize(extract_tweets(parse_archive(spark, data_dir))), "whole-feed"
    )
    return table.read()


def scan_tweets_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default search's hits using a partitioned JDBC read of a copy of the tweet table."""
    table = open_tweet_database(spark, f"copy_{get_dataset_key(data_dir)}")
    table.append(read_table(spark, data_dir, "tweets"), "whole-table")
    return find_hits(table.read(SearchSpec().bounds()), SearchSpec())


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users as a document collection with an explicit schema."""
    return UserDocuments(get_table_path(data_dir, "users"), format="parquet").read(
        spark
    )


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and its embedded originals into an empty store, one row per tweet, and join tweets to users."""
    sandbox = Sandbox(spark, data_dir)
    merge_feed(sandbox.feed(), sandbox.store)
    return drilldown.with_author_names(
        sandbox.store.read_tweets(), sandbox.store.read_users()
    )


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the tweets by day and return the row count of each partition."""
    by_day = TweetsByDay(spark, new_scratch_path(spark))
    by_day.build(read_table(spark, data_dir, "tweets"))
    return (
        by_day.table.read().groupBy("created_date").agg(F.count("*").alias("row_count"))
    )


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags, mentions and URLs from each row of the tweet table."""
    return explode_entities(read_table(spark, data_dir, "tweets"), "tweet_id")


def rename_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename user columns to avoid collisions with tweet columns."""
    return prepare_users_for_join(read_table(spark, data_dir, "users"))


def filter_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets that contain the keyword, without applying the time range filter."""
    return read_table(spark, data_dir, "tweets").filter(SearchSpec().has_keyword())


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets in the search time range, without applying the keyword filter."""
    return read_table(spark, data_dir, "tweets").filter(SearchSpec().in_period())


def coerce_search_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed lines' timestamp strings and filter to the search time range."""
    return with_typed_times(_read_raw_feed_times(spark, data_dir)).filter(
        SearchSpec().in_period()
    )


def filter_author_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles whose name contains "Tal"."""
    return find_authors(read_table(spark, data_dir, "users"), BY_AUTHOR)


def join_hit_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all hits to authors whose name contains "Tal"; unmatched hits have null author columns."""
    return find_hits_with_authors(
        *_read_tweets_and_users(spark, data_dir), BY_AUTHOR
    ).select(*TWEETS, *RESULT_AUTHOR_COLUMNS)


def project_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all hits to their authors and select the search result columns."""
    hits = find_hits_with_authors(
        *_read_tweets_and_users(spark, data_dir), SearchSpec()
    )
    return hits.select(*RESULT_TWEET_COLUMNS, *RESULT_AUTHOR_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits with their authors, filling nulls with '', 0 or false."""
    return with_defaults(project_result(spark, data_dir))


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's position in descending order of retweet count."""
    hits = _read_default_hits(spark, data_dir).select("tweet_id", "retweet_count")
    return paginate_hits(hits, SearchSpec()).select("position", *hits.columns)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most retweeted hits with their authors."""
    return get_top_hits(*_read_tweets_and_users(spark, data_dir), SearchSpec())


def result_page(spark: SparkSession, data_dir: str, page_no: int = 1) -> DataFrame:
    """Return one page of 15 hits in descending order of retweet count."""
    return get_top_hits(
        *_read_tweets_and_users(spark, data_dir),
        SearchSpec(),
        PAGE_SIZE,
        (page_no - 1) * PAGE_SIZE,
    )


def join_retweeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tweet to its author's name and screen name for the retweet drill-down."""
    tweets, users = _read_tweets_and_users(spark, data_dir)
    return drilldown.with_author_names(
        tweets.select("tweet_id", "user_id", "retweet_id", "created_at", "text"), users
    )


def agg_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all retweets of each original tweet into pages of 1,000, newest first."""
    ranked_retweets = drilldown.rank_retweets(*_read_tweets_and_users(spark, data_dir))
    return drilldown.collect_into_pages(
        ranked_retweets, "retweet_id", drilldown.RETWEET_ENTRY_COLUMNS
    )


def join_retweet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each hit to its retweet panel; hits without retweets have null panel columns."""
    panels = drilldown.build_retweet_panels(*_read_tweets_and_users(spark, data_dir))
    return lookup_join(
        _read_default_hits(spark, data_dir).select("tweet_id"),
        materialize(panels),
        "tweet_id",
    )


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts with exact duplicates removed."""
    return drilldown.get_distinct_posts(read_table(spark, data_dir, "tweets"))


def join_author_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source posts for the author drill-downs: one row per hit, without self-join fan-out."""
    return _read_default_hits(spark, data_dir).select(
        "user_id", *drilldown.POST_ENTRY_COLUMNS
    )


def sort_posts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each author's distinct hits, newest first."""
    return drilldown.rank_posts(_read_default_hits(spark, data_dir))


def agg_author_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all of each author's distinct hits into pages of 1,000, newest first."""
    return drilldown.collect_into_pages(
        sort_posts_by_time(spark, data_dir), "user_id", drilldown.POST_ENTRY_COLUMNS
    )


def join_post_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each of the top 100 hits to every page of its author's hits."""
    top_hits = top_k(spark, data_dir).select("rank", "tweet_id", "user_id")
    # Safe to broadcast: top_hits has at most 100 rows.
    pages = agg_author_posts(spark, data_dir).join(F.broadcast(top_hits), "user_id")
    return pages.select(*top_hits.columns, "page_no", "entries")


def exclude_current_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each of the top 100 hits with the pages of its author's hits, excluding the hit itself."""
    return join_post_lists(spark, data_dir).withColumn(
        "entries", drilldown.remove_current_post("entries")
    )


def result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each of the top 100 hits has a verified author and whether it has stored retweets."""
    flagged = with_flags(search(*_read_tweets_and_users(spark, data_dir)))
    return flagged.select("rank", "tweet_id", "verified", "has_retweets")


def search_one_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hits from authors matching "Tal" by follower count, with each author's five latest posts (unfiltered)."""
    spec = SearchSpec(
        author="Tal", metric="followers_count", wildcards=False, only_author=True
    )
    return search(
        *_read_tweets_and_users(spark, data_dir), spec, all_posts=True, max_posts=5
    )


def cache_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of hits for each of the five metrics, caching the tables so they are read once."""
    with cached_tables(open_data_store(spark, data_dir)) as (tweets, users):
        pages = (
            get_top_hits(
                tweets, users, SearchSpec(metric=metric), PAGE_SIZE
            ).selectExpr(
                f"'{metric}' AS metric", "rank", "tweet_id", f"{metric} AS metric_value"
            )
            for metric in METRICS
        )
        return materialize(reduce(DataFrame.union, pages))


def saved_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each request's results, then return their rows from a second instance that reuses the saved results."""
    requests = read_table(spark, data_dir, "search_requests")
    path = f"{new_scratch_path(spark)}/saved"
    SavedSearches(open_data_store(spark, data_dir), path).serve(requests)
    return (
        SavedSearches(open_data_store(spark, data_dir), path)
        .serve(requests)
        .select("request_id", F.inline("answer"))
    )
