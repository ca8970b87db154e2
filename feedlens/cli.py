"""The command line: load feeds, search, and run the ready-made queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.importing import (
    FolderImport,
    StrictFolderImport,
    import_clean_files,
    import_feed,
    merge_feed,
)
from feedlens.jobs.indexed_search import EntitySearch, RankedSearch, WordSearch
from feedlens.jobs.indexing import RetweetLookup
from feedlens.jobs.saved_searches import SavedResults, SavedSearches
from feedlens.jobs.searching import (
    spec_to_request,
    get_configured_store,
    search_batch,
    search_store,
)
from feedlens.operators.search import RESULT_LIMIT, SearchSpec, get_timeline_page
from feedlens.plans.catalog import discover_queries
from feedlens.schemas import METRICS, SEARCH_REQUESTS, to_schema_ddl
from feedlens.session import build_session
from feedlens.sources.feed import Feed
from feedlens.sources.store import Store
from feedlens.sources.tables import NEVER_WRITTEN
from feedlens.streaming.loading import RejectWriter, TweetWriter, UserWriter
from feedlens.streaming.runner import start_feed_stream


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store_options = {"by_day": args.by_day, "user_format": args.user_format}
    if not (args.tweets or args.users):
        return (
            Store.in_folder(spark, args.store, **store_options)
            if args.store
            else get_configured_store(spark)
        )
    if args.store or not (args.tweets and args.users):
        raise ValueError("Give either --store, or both --tweets and --users")
    return Store.at(spark, args.tweets, args.users, **store_options)


def _require_loaded_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = _store(spark, args)
    if store.tweets.version() == NEVER_WRITTEN:
        raise ValueError(
            "The store has no tweets; check its location, or import a feed first"
        )
    return store


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    feed = Feed(args.feed, args.stamped)
    store = _store(spark, args)
    import_options = {
        "include_originals": args.originals,
        "quoted_literals": args.unquote,
        "fail_on_invalid": args.fail,
    }
    if any(import_options.values()) and (args.merge or args.strict or args.journal):
        raise ValueError("--originals, --unquote and --fail belong to the plain import")
    if args.merge and args.journal:
        raise ValueError(
            "--merge takes no --journal, since merging a file twice changes nothing"
        )
    if args.journal:
        job = (StrictFolderImport if args.strict else FolderImport)(
            feed, store, args.journal
        )
        job.run()
        return job.loaded_files().orderBy("file_name")
    if args.strict:
        return import_clean_files(feed, store, args.load)
    if args.merge:
        return merge_feed(feed, store, args.load)
    return import_feed(feed, store, args.load, **import_options)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _store(spark, args)
    consumers = [RejectWriter(store), TweetWriter(store), UserWriter(store)]
    feed = Feed(args.feed, args.stamped)
    trigger_options = {"every": args.every, "files_per_batch": args.files_per_batch}
    start_feed_stream(
        spark, feed, consumers, args.checkpoint, **trigger_options
    ).awaitTermination()


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spec_args = (
        args.start,
        args.end,
        args.keyword,
        args.author,
        args.metric,
        args.order,
    )
    spec = SearchSpec(
        *spec_args, wildcards=not args.literal, only_author=args.only_author
    )
    store = _require_loaded_store(spark, args)
    if not args.saved:
        return search_store(
            store, spec, limit=args.limit, offset=args.offset, max_posts=args.max_posts
        )
    if args.offset + args.limit > RESULT_LIMIT or args.max_posts is not None:
        raise ValueError(
            f"A saved result has the first {RESULT_LIMIT} hits, each with all of its posts"
        )
    return (
        SavedResults(store, args.saved)
        .search(spec)
        .filter(f"rank - {args.offset} BETWEEN 1 AND {args.limit}")
    )


def _build_indexes(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _require_loaded_store(spark, args)
    tweets = store.read_tweets()
    WordSearch(spark, f"{args.indexes}/words").build(tweets)
    EntitySearch(spark, f"{args.indexes}/entities").build(tweets)
    RankedSearch(spark, f"{args.indexes}/relevance").build(tweets, store.read_users())
    RetweetLookup(spark, f"{args.indexes}/retweets").build(tweets)


def _search_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    request = spec_to_request(
        spark, SearchSpec(args.start, args.end, args.terms, args.author)
    )
    index_path = f"{args.indexes}/{args.by}"
    if args.by == "relevance":
        return RankedSearch(spark, index_path).search(request).drop("request_id")
    if args.author:
        raise ValueError("--author goes with --by relevance")
    if args.by == "entities":
        return (
            EntitySearch(spark, index_path)
            .search(request, _store(spark, args).read_users())
            .drop("request_id")
        )
    return WordSearch(spark, index_path).search(request).drop("request_id")


def _get_user_posts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spec = SearchSpec(args.start, args.end, args.keyword)
    return get_timeline_page(
        _require_loaded_store(spark, args).read_period(*spec.bounds()),
        spec,
        args.user_id,
        args.page,
    )


def _get_retweets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lookup = RetweetLookup(spark, f"{args.indexes}/retweets")
    if lookup.table.version() == NEVER_WRITTEN:
        raise ValueError(f"There is no index at {lookup.table.path}; build it first")
    return lookup.page(_store(spark, args).read_users(), args.tweet_id, args.page)


def _run_batch_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = _require_loaded_store(spark, args)
    requests = spark.read.schema(to_schema_ddl(SEARCH_REQUESTS)).parquet(args.table)
    if args.saved:
        return (
            SavedSearches(store, args.saved)
            .serve(requests)
            .selectExpr("request_id", "inline(answer)")
        )
    return search_batch(store, requests, args.refused)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.query](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store",
        help="folder of the store (default: FEEDLENS_TWEET_STORE and FEEDLENS_USER_STORE)",
    )
    store.add_argument(
        "--tweets",
        help="path or jdbc: address of the tweet table, if the tables are kept apart",
    )
    store.add_argument(
        "--users", help="path of the user table, if the tables are kept apart"
    )
    store.add_argument(
        "--user-format",
        default="parquet",
        help="parquet, or json or mongodb for a document collection",
    )
    store.add_argument(
        "--by-day", action="store_true", help="divide a new tweet table by day"
    )
    period = argparse.ArgumentParser(add_help=False)
    for field in ("start", "end"):
        period.add_argument(
            f"--{field}",
            default=getattr(SearchSpec, field),
            help="in UTC (default: %(default)r)",
        )
    indexes = argparse.ArgumentParser(add_help=False)
    indexes.add_argument("--indexes", required=True, help="folder of the indexes")
    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("feed", help="JSON-lines file or folder")
    feed.add_argument(
        "--stamped",
        action="store_true",
        help="each line is wrapped with its line_id and file_name",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )

    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__)
    parser.add_argument(
        "--spark-log",
        choices=("ERROR", "WARN", "INFO"),
        default="ERROR",
        help="Spark's log level",
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    command = subparsers.add_parser(
        "import", parents=[feed, store, output], help="load feed files into the store"
    )
    command.set_defaults(action=_run_import)
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--merge",
        action="store_true",
        help="keep one row per tweet, embedded originals included",
    )
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="refuse every file that has an invalid line",
    )
    command.add_argument(
        "--journal", help="note loaded files in this folder, and skip them next time"
    )
    command.add_argument(
        "--load", help="a name for this load, which makes it safe to run again"
    )
    command.add_argument(
        "--originals",
        action="store_true",
        help="also store the originals embedded in retweets",
    )
    command.add_argument(
        "--unquote",
        action="store_true",
        help='read "null", "true" and "false" as literals',
    )
    command.add_argument(
        "--fail", action="store_true", help="load nothing at all if any line is invalid"
    )

    command = subparsers.add_parser(
        "stream",
        parents=[feed, store],
        help="keep the store current from a feed folder",
    )
    command.set_defaults(action=_run_stream)
    command.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    command.add_argument(
        "--every", help='keep looking for files at this interval, such as "1 minute"'
    )
    command.add_argument("--files-per-batch", type=int)

    command = subparsers.add_parser(
        "search", parents=[store, period, output], help="run one search"
    )
    command.set_defaults(action=_search)
    for field in ("keyword", "author"):
        command.add_argument(
            f"--{field}",
            default=getattr(SearchSpec, field),
            help="(default: %(default)r)",
        )
    command.add_argument("--metric", choices=METRICS, default=SearchSpec.metric)
    command.add_argument(
        "--order", choices=("Descending", "Ascending"), default=SearchSpec.order
    )
    command.add_argument(
        "--literal", action="store_true", help="take %% and _ as themselves"
    )
    command.add_argument(
        "--only-author", action="store_true", help="drop the hits of other authors"
    )
    command.add_argument("--limit", type=int, default=RESULT_LIMIT)
    command.add_argument("--offset", type=int, default=0)
    command.add_argument(
        "--max-posts", type=int, help="list at most so many posts of each author"
    )
    command.add_argument(
        "--saved", help="reuse and keep complete results in this folder"
    )

    command = subparsers.add_parser(
        "index",
        parents=[store, indexes],
        help="build the indexes from the store as it is",
    )
    command.set_defaults(action=_build_indexes)

    command = subparsers.add_parser(
        "find", parents=[store, indexes, period, output], help="search through an index"
    )
    command.set_defaults(action=_search_index)
    command.add_argument("terms", help="words, or hashtags, mentions and URLs")
    command.add_argument(
        "--by", choices=("words", "entities", "relevance"), default="words"
    )
    command.add_argument(
        "--author",
        default="",
        help="the beginnings of words in the author's name or handle",
    )

    command = subparsers.add_parser(
        "posts",
        parents=[store, period, output],
        help="show a page of an author's posts",
    )
    command.set_defaults(action=_get_user_posts)
    command.add_argument("user_id", type=int)
    command.add_argument("--keyword", default="", help="only posts that match this")
    command.add_argument("--page", type=int, default=1)

    command = subparsers.add_parser(
        "retweets", parents=[store, indexes, output], help="show a page of retweets"
    )
    command.set_defaults(action=_get_retweets)
    command.add_argument("tweet_id", type=int)
    command.add_argument("--page", type=int, default=1)

    command = subparsers.add_parser(
        "requests",
        parents=[store, output],
        help="answer a Parquet table of search requests",
    )
    command.set_defaults(action=_run_batch_search)
    command.add_argument("table")
    command.add_argument("--saved", help="reuse and keep answers in this folder")
    command.add_argument(
        "--refused", help="list malformed requests in this table instead of the log"
    )

    command = subparsers.add_parser(
        "run", parents=[output], help="run a ready-made query on a data folder"
    )
    command.set_defaults(action=_run_query)
    command.add_argument("query", choices=discover_queries(), metavar="query")
    command.add_argument(
        "data", help="folder with tweets.parquet, users.parquet and the other tables"
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _show(df: DataFrame, width: int = 80) -> None:
    """Print the first rows, ordered by ``rank`` if present. Values are truncated first so the sort moves less data."""
    truncated = df.withColumns(
        {name: F.left(df[name].cast("string"), F.lit(width)) for name in df.columns}
    )
    (
        truncated.orderBy(F.col("rank").cast("long"))
        if "rank" in df.columns
        else truncated
    ).show(RESULT_LIMIT, width)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        result = args.action(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            _show(result)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error).splitlines()[0])
