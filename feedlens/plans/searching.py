"""Search queries over the store."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.importing import import_feed, load_parsed
from feedlens.jobs.saved_searches import SavedResults, SavedSearches
from feedlens.jobs.searching import (
    get_configured_store,
    import_and_search,
    search_batch,
    search_store,
)
from feedlens.operators.discovery import (
    count_hits_by_facet,
    count_hits_by_hour,
    tweets_by_author,
    find_tweets_mentioning_users,
    filter_tweets_by_hashtag,
)
from feedlens.operators.display import build_result_cards
from feedlens.operators.drilldown import with_author_names
from feedlens.operators.joins import lookup_join
from feedlens.operators.relevance import rank_by_relevance, find_similar_tweets
from feedlens.operators.search import (
    PAGE_SIZE,
    RESULT_AUTHOR_COLUMNS,
    SearchSpec,
    paginate_hits,
    find_authors,
    find_hits_with_authors,
    prepare_users_for_join,
    search,
    paginate_timelines,
    get_top_hits,
)
from feedlens.plans.sandbox import Sandbox, parse_archive
from feedlens.settings import Settings
from feedlens.sources.dataset import read_table, read_tables, get_table_path
from feedlens.sources.store import Store
from feedlens.workspace import cached, materialize, new_scratch_path

BY_AUTHOR = SearchSpec(author="Tal", wildcards=False)


def open_data_store(spark: SparkSession, data_dir: str) -> Store:
    """Open the store configured in the environment, defaulting to the tables in ``data_dir``. For read-only use."""
    return get_configured_store(
        spark, get_table_path(data_dir, "tweets"), get_table_path(data_dir, "users")
    )


def search_tweets(
    spark: SparkSession, data_dir: str, spec: SearchSpec = SearchSpec()
) -> DataFrame:
    """Return the top 100 hits, each with its author, latest retweets and the author's matching posts."""
    return search_store(open_data_store(spark, data_dir), spec)


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 result cards, with nulls filled, avatars validated and each post excluded from its own list."""
    tweets, users, url_status = read_tables(
        spark, data_dir, "tweets", "users", "url_status"
    )
    return build_result_cards(search(tweets, users, limit=PAGE_SIZE), url_status)


def search_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid requests in the request table as one batch and return the top 100 hits for each."""
    requests = read_table(spark, data_dir, "search_requests")
    return search_batch(
        open_data_store(spark, data_dir),
        requests,
        refused=f"{new_scratch_path(spark)}/refused",
    )


def saved_search_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requests from saved searches and return the saved search ID and first result page for each."""
    saved_searches = SavedSearches(
        open_data_store(spark, data_dir), f"{new_scratch_path(spark)}/saved"
    )
    return saved_searches.serve(
        read_table(spark, data_dir, "search_requests")
    ).selectExpr(
        "request_id",
        "search_id AS computed_by",
        "search_id <> request_id AS reused",
        "size(answer) AS saved_rows",
        f"slice(answer.tweet_id, 1, {PAGE_SIZE}) AS page",
    )


def saved_search_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each request's results, import the feed, and return the tweets whose rank changed on refresh."""
    sandbox = Sandbox(spark, data_dir, tweets=True, users=True)
    saved_searches = SavedSearches(sandbox.store, sandbox.path("saved"))
    saved_searches.serve(sandbox.read("search_requests"))
    with cached(parse_archive(spark, data_dir)) as parsed:
        load_parsed(parsed, sandbox.store)
    return saved_searches.refresh().withColumnRenamed("search_id", "request_id")


def saved_search_full_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full result rows of each distinct request, then serve the same requests from the saved results."""
    requests = read_table(spark, data_dir, "search_requests")
    results_path = new_scratch_path(spark)
    SavedResults(open_data_store(spark, data_dir), results_path).serve(requests)
    return SavedResults(open_data_store(spark, data_dir), results_path).serve(requests)


def import_search_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the feed into a store that keeps users in a document collection, then run the default search."""
    sandbox = Sandbox(spark, data_dir)
    settings = Settings.from_environment()
    locations = (
        sandbox.path("tweets"),
        settings.documents_location or sandbox.path("users"),
        sandbox.path("rejects"),
    )
    store = Store.at(spark, *locations, user_format=settings.documents_format)
    store.add_tweets(sandbox.read("tweets"))
    store.add_users(sandbox.read("users"))
    import_feed(sandbox.feed(), store)
    users = materialize(store.read_users())
    signup_times = (
        prepare_users_for_join(users)
        .filter("name IS NOT NULL")
        .select("user_id", "user_created_at")
    )
    hits = lookup_join(
        get_top_hits(store.read_tweets(), users, SearchSpec()),
        signup_times,
        "user_id",
        costly=True,
    )
    tweet_columns = (
        "tweet_id",
        "user_id",
        "created_at",
        "text",
        "source",
        "favorite_count",
        "retweet_count",
    )
    return hits.select(
        "rank", *tweet_columns, *RESULT_AUTHOR_COLUMNS, "user_created_at"
    )


def author_timeline_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each author's hits into pages of 15 posts. Pages can also be requested individually."""
    return paginate_timelines(read_table(spark, data_dir, "tweets"), SearchSpec())


def import_then_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: load the feed files into an empty store, then rank the hits by author follower count."""
    sandbox = Sandbox(spark, data_dir)
    return import_and_search(
        sandbox.feed(), sandbox.store, SearchSpec(metric="followers_count")
    ).select(
        "rank",
        "tweet_id",
        "user_id",
        "created_at",
        "text",
        "retweet_count",
        "retweet_id",
        "name",
        "screen_name",
        "followers_count",
        "stored_retweets",
        "author_hits",
    )


def search_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and paginate all hits in ascending order of author friend count."""
    spec = SearchSpec(metric="friends_count", order="Ascending")
    hits = find_hits_with_authors(
        *read_tables(spark, data_dir, "tweets", "users"), spec
    )
    return paginate_hits(
        hits.select(
            "tweet_id", "user_id", "created_at", "text", "name", "friends_count"
        ),
        spec,
    )


def search_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets by users whose name contains "Tal"."""
    hits = tweets_by_author(*read_tables(spark, data_dir, "tweets", "users"), BY_AUTHOR)
    tweet_columns = (
        "tweet_id",
        "user_id",
        "created_at",
        "text",
        "retweet_count",
        "retweet_id",
    )
    return hits.select(*tweet_columns, "name", "screen_name", "followers_count")


def search_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets tagged #velka (case-insensitive), with author names."""
    tweets, users = read_tables(spark, data_dir, "tweets", "users")
    tagged = filter_tweets_by_hashtag(tweets.filter(SearchSpec().in_period()), "velka")
    return with_author_names(
        tagged.select("tweet_id", "user_id", "created_at", "text", "retweet_count"),
        users,
        costly=True,
    )


def search_by_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets that mention a user whose name contains "Tal"."""
    tweets, users = read_tables(spark, data_dir, "tweets", "users")
    return find_tweets_mentioning_users(tweets, find_authors(users, BY_AUTHOR))


def search_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 original tweets most relevant to the query "modivar velka orun"."""
    return rank_by_relevance(
        read_table(spark, data_dir, "tweets"), "modivar velka orun"
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits by each of five facets to show how the search could be refined."""
    return count_hits_by_facet(
        *read_tables(spark, data_dir, "tweets", "users"), SearchSpec()
    )


def search_hit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of keyword hits and of all tweets since April 1, 2020."""
    return count_hits_by_hour(
        read_table(spark, data_dir, "tweets"), SearchSpec(start="2020-04-01 00:00:00")
    )


def related_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five originals by text similarity for each of the 15 most retweeted originals with the keyword."""
    return find_similar_tweets(
        read_table(spark, data_dir, "tweets"), SearchSpec().has_keyword()
    )
