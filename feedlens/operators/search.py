"""Run a single search: filter the tweets, rank the hits, then look up details for the top hits only."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.patterns import matches, prepare_pattern
from feedlens.functions.times import floor_divide, parse_feed_time
from feedlens.operators.drilldown import (
    PANEL_SIZE,
    POST_ENTRY_COLUMNS,
    get_distinct_posts,
    get_page,
    paginate_by_key,
    collect_posts_by_user,
    build_retweet_panels,
)
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import with_row_numbers, get_top_n
from feedlens.schemas import AUTHOR_METRICS, METRICS, TWEETS
from feedlens.workspace import materialize

RESULT_LIMIT = 100
PAGE_SIZE = 15
# Results are ranked in a single task and their ids are broadcast. Use ``paginate_hits`` for larger result sets.
MAX_RANK = 10_000

RESULT_TWEET_COLUMNS = (
    "tweet_id",
    "user_id",
    "created_at",
    "text",
    "source",
    "reply_count",
    "retweet_count",
    "favorite_count",
)
RESULT_AUTHOR_COLUMNS = (
    "name",
    "screen_name",
    "profile_picture",
    "description",
    "verified",
    "followers_count",
    "friends_count",
    "favourites_count",
    "location",
)


def _parse_bound(text: str) -> datetime:
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        timestamp = None
    if timestamp is None or timestamp.isoformat(" ") != text:
        raise ValueError(
            f"A search bound must be a real time like 2020-04-25 14:48:35, not {text!r}"
        )
    return timestamp.replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class SearchSpec:
    """Search parameters. The first six fields and their defaults match the search form.

    * ``start`` and ``end`` are inclusive UTC bounds on ``created_at``.
    * ``keyword`` is matched against the text and ``author`` against the display name; both are case-sensitive.
    * ``metric`` is the column to sort by; any ``order`` other than ``Ascending`` sorts descending.
    * ``wildcards``: treat ``%`` and ``_`` in ``keyword`` and ``author`` as wildcards rather than literals.
    * ``only_author``: drop hits that do not match ``author`` instead of returning them without a profile.
    """

    start: str = "2010-03-22 11:49:18"
    end: str = "2020-04-25 14:48:35"
    keyword: str = "Modi"
    author: str = ""
    metric: str = "retweet_count"
    order: str = "Descending"
    wildcards: bool = True
    only_author: bool = False

    def __post_init__(self) -> None:
        self.bounds()
        if self.metric not in METRICS:
            raise ValueError(
                f"Cannot sort by {self.metric!r}; choose one of {', '.join(METRICS)}"
            )

    def bounds(self) -> tuple[datetime, datetime]:
        """Return ``start`` and ``end`` as UTC datetimes."""
        return _parse_bound(self.start), _parse_bound(self.end)

    def in_period(self) -> Column:
        """Return a predicate for tweets whose ``created_at`` is within the bounds."""
        start, end = (
            F.lit(bound.isoformat()).cast("timestamp") for bound in self.bounds()
        )
        return F.col("created_at").between(start, end)

    def has_keyword(self) -> Column:
        """Return a predicate for tweets whose ``text`` matches ``keyword``."""
        return self._matches("text", self.keyword)

    def is_author(self) -> Column:
        """Return a predicate for users whose ``name`` matches ``author``. A null name never matches."""
        return self._matches("name", self.author)

    def ranking(
        self, tie_breakers: Sequence[str] = tuple(TWEETS)
    ) -> list[Column | str]:
        """Return the sort order for hits. Nulls sort lowest, and tie-breakers make the results deterministic."""
        return [
            F.asc(self.metric) if self.order == "Ascending" else F.desc(self.metric),
            *tie_breakers,
        ]

    def _matches(self, column: str, pattern: str) -> Column:
        if self.wildcards and any(char in pattern for char in "%_\\"):
            return matches(F.col(column), prepare_pattern(F.lit(pattern)))
        return F.col(column).contains(pattern)


def with_typed_times(tweets: DataFrame) -> DataFrame:
    """Convert ``created_at`` to a timestamp if it is stored as a feed-format string or a UTC ``timestamp_ntz``."""
    dtype = dict(tweets.dtypes)["created_at"]
    if dtype == "string":
        return tweets.withColumn("created_at", parse_feed_time("created_at"))
    if dtype == "timestamp_ntz":
        return tweets.withColumn(
            "created_at", F.expr("timestamp(string(created_at) || 'Z')")
        )
    return tweets


def prepare_users_for_join(users: DataFrame) -> DataFrame:
    """Rename ``created_at`` to ``user_created_at`` to avoid a name collision with the tweet column."""
    return users.withColumnRenamed("created_at", "user_created_at")


def find_hits(tweets: DataFrame, spec: SearchSpec) -> DataFrame:
    """Return the tweets that match the keyword and time range. Duplicates are kept."""
    return with_typed_times(tweets).filter(spec.in_period() & spec.has_keyword())


def find_authors(users: DataFrame, spec: SearchSpec) -> DataFrame:
    """Return the profiles that match the author filter."""
    return users.filter(spec.is_author()).select("user_id", *RESULT_AUTHOR_COLUMNS)


def _has_strict_author_filter(spec: SearchSpec) -> bool:
    return spec.only_author and spec.author != ""


def find_hits_with_authors(
    tweets: DataFrame, users: DataFrame, spec: SearchSpec
) -> DataFrame:
    """Join hits to matching author profiles. Unmatched hits get nulls, or are dropped by a strict author filter."""
    how = "inner" if _has_strict_author_filter(spec) else "left"
    return lookup_join(
        find_hits(tweets, spec), find_authors(users, spec), "user_id", how
    )


def get_top_hits(
    tweets: DataFrame,
    users: DataFrame,
    spec: SearchSpec,
    limit: int = RESULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return the top ``limit`` hits with their authors and ``rank``, after skipping the first ``offset``.

    When neither sorting nor filtering depends on the author, profiles are looked up for the top hits only.
    """
    if min(limit, offset) < 0 or offset + limit > MAX_RANK:
        raise ValueError(
            f"A search shows hits between the first and number {MAX_RANK}; page through all hits for more"
        )
    if spec.metric in AUTHOR_METRICS or _has_strict_author_filter(spec):
        results = get_top_n(
            find_hits_with_authors(tweets, users, spec), spec.ranking(), offset + limit
        )
    else:
        top_hits = get_top_n(find_hits(tweets, spec), spec.ranking(), offset + limit)
        results = lookup_join(
            top_hits, find_authors(users, spec), "user_id", costly=True
        )
    return results.filter(F.col("rank") > offset).select(
        "rank", *TWEETS, *RESULT_AUTHOR_COLUMNS
    )


def paginate_hits(
    hits: DataFrame, spec: SearchSpec, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``position``, ``page_no`` and ``total_hits`` to every hit.

    ``hits`` must contain the metric column. Other columns are optional; any tweet columns act as tie-breakers.
    """
    numbered = with_row_numbers(
        hits, [], spec.ranking([name for name in TWEETS if name in hits.columns])
    )
    page_no = floor_divide(F.col("position") - 1, page_size) + 1
    return numbered.select(
        "position",
        page_no.alias("page_no"),
        *hits.columns,
        F.col("group_size").alias("total_hits"),
    )


def paginate_timelines(
    tweets: DataFrame, spec: SearchSpec, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each author's distinct hits, newest first, so that every ``posts`` array has a bounded size."""
    posts = get_distinct_posts(find_hits(tweets, spec))
    return _format_timeline_pages(
        paginate_by_key(posts, "user_id", POST_ENTRY_COLUMNS, page_size), page_size
    )


def get_timeline_page(
    tweets: DataFrame,
    spec: SearchSpec,
    user_id: int,
    page_no: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one row of :func:`paginate_timelines`, or no rows if ``page_no`` is past the last page.

    The ``user_id`` filter is pushed down to the scan.
    """
    posts = materialize(
        get_distinct_posts(find_hits(tweets.filter(F.col("user_id") == user_id), spec))
    )
    return _format_timeline_pages(
        get_page(posts, "user_id", POST_ENTRY_COLUMNS, page_size, page_no), page_size
    )


def _format_timeline_pages(pages: DataFrame, page_size: int) -> DataFrame:
    page_count = f"(list_size + {page_size - 1}) div {page_size} AS page_count"
    return pages.selectExpr(
        "user_id", "page_no", page_count, "list_size AS post_count", "entries AS posts"
    )


def _filter_to_result_retweets(top_hits: DataFrame, tweets: DataFrame) -> DataFrame:
    # The broadcasts here and below hold one id per result row, so they are bounded by the search limit.
    return tweets.join(
        F.broadcast(top_hits.selectExpr("tweet_id AS retweet_id")),
        "retweet_id",
        "left_semi",
    )


def _filter_to_result_authors(top_hits: DataFrame, tweets: DataFrame) -> DataFrame:
    authors = F.broadcast(top_hits.selectExpr("user_id AS author_id"))
    return tweets.join(
        authors, F.col("author_id").eqNullSafe(F.col("user_id")), "left_semi"
    )


def search(
    tweets: DataFrame,
    users: DataFrame,
    spec: SearchSpec = SearchSpec(),
    *,
    limit: int = RESULT_LIMIT,
    offset: int = 0,
    max_retweets: int = PANEL_SIZE,
    max_posts: int | None = None,
    all_posts: bool = False,
    of_period: DataFrame | None = None,
) -> DataFrame:
    """Return the top hits, each with its ``rank``, its author and two drill-downs.

    * ``stored_retweets`` and ``retweets``: the number of rows that retweet the hit, regardless of text or time, and
      the newest ``max_retweets`` of them (null if there are none).
    * ``posts``: the author's hits, or all their tweets with ``all_posts``, newest first. This is a single array,
      so if an author may have millions, set ``max_posts`` and paginate with :func:`get_timeline_page` instead.

    ``of_period`` is an optional cheaper source for the tweets in the time range. Hits are ranked eagerly so that
    the drill-downs share one ranking. The output is unsorted, because sorting would move all the arrays into a
    single task.
    """
    tweets = with_typed_times(tweets)
    of_period = tweets if of_period is None else of_period
    top_hits = materialize(get_top_hits(of_period, users, spec, limit, offset))
    author_posts = _filter_to_result_authors(
        top_hits, tweets if all_posts else find_hits(of_period, spec)
    )
    results = top_hits.join(
        build_retweet_panels(
            _filter_to_result_retweets(top_hits, tweets), users, max_retweets
        ),
        "tweet_id",
        "left",
    )
    # Broadcast the small result set to avoid shuffling the collected post arrays.
    posts_by_author = collect_posts_by_user(author_posts, max_posts).withColumnRenamed(
        "user_id", "author_id"
    )
    return (
        posts_by_author.join(
            F.broadcast(results), F.col("author_id").eqNullSafe(F.col("user_id"))
        )
        .fillna({"stored_retweets": 0})
        .select(
            "rank",
            *RESULT_TWEET_COLUMNS,
            *RESULT_AUTHOR_COLUMNS,
            "stored_retweets",
            "retweets",
            "posts",
        )
    )


def search_with_counts(
    tweets: DataFrame, users: DataFrame, spec: SearchSpec, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return :func:`get_top_hits` with drill-down counts: ``stored_retweets`` and distinct ``author_hits``."""
    top_hits = materialize(get_top_hits(tweets, users, spec, limit))
    retweets_by_tweet = _filter_to_result_retweets(top_hits, tweets).groupBy(
        F.col("retweet_id").alias("tweet_id")
    )
    hits_by_author = _filter_to_result_authors(
        top_hits, find_hits(tweets, spec)
    ).groupBy("user_id")
    return (
        top_hits.join(
            retweets_by_tweet.agg(F.count("*").alias("stored_retweets")),
            "tweet_id",
            "left",
        )
        .join(
            hits_by_author.agg(F.count_distinct("tweet_id").alias("author_hits")),
            "user_id",
        )
        .fillna({"stored_retweets": 0})
        .select(*top_hits.columns, "stored_retweets", "author_hits")
    )
