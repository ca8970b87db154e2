"""Index-backed searches that read only the index entries for their terms and the matching tweets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import has_words, hashtags, mentions, urls, words
from feedlens.functions.times import parse_form_time, utc_day
from feedlens.jobs.indexing import EntityIndex, WordIndex, range_partition_by_keys
from feedlens.operators.drilldown import with_author_names
from feedlens.operators.indexes import explode_entities
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import top_per_group
from feedlens.operators.pruning import build_term_filter, build_key_range_filter
from feedlens.operators.relevance import (
    get_score_order,
    compute_bm25_term_score,
    explode_word_counts,
)
from feedlens.operators.requests import get_valid_requests
from feedlens.operators.search import RESULT_LIMIT
from feedlens.operators.versions import current_tweets, originals
from feedlens.schemas import TWEETS
from feedlens.sources.tables import NEVER_WRITTEN, Table
from feedlens.workspace import materialize, materialize_measuring, release

_POSTINGS_SCHEMA = {
    "word": "string",
    "created_at": "timestamp",
    "tweet_id": "bigint",
    "user_id": "bigint",
    "count": "int",
    "length": "int",
}
_VOCABULARY_SCHEMA = {
    "word": "string",
    "holders": "bigint",
    "size": "bigint",
    "mean_length": "double",
}
_SEARCH_COLUMNS = ("request_id", "since", "until")
_IN_PERIOD = "created_at BETWEEN since AND until"


class _IndexedSearch:
    """Base class that stores a copy of the indexed tweets, sorted by id, alongside the index."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._tweets = Table(
            spark,
            f"{base_path}/tweets",
            TWEETS,
            sort_by=["tweet_id"],
            compression="zstd",
        )

    def _store(
        self,
        tweets: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Store the output of ``transform``. Its input is partitioned by ``tweet_id``, so it needs no extra shuffle."""
        self._tweets.replace(transform(range_partition_by_keys(tweets, "tweet_id")))
        return self._tweets.read()

    def _fetch(self, hits: DataFrame, *columns: str) -> DataFrame:
        """Join stored tweet columns to ``hits``, scanning only the id ranges that contain hits."""
        if self._tweets.version() == NEVER_WRITTEN:
            raise ValueError(
                f"There is no index at {self._tweets.path}; build it first"
            )
        hits = materialize(hits)
        stored = (
            self._tweets.read()
            .filter(build_key_range_filter(hits, "tweet_id"))
            .select("tweet_id", *columns)
        )
        return stored.join(hits, "tweet_id")


class WordSearch(_IndexedSearch):
    """Case-insensitive, whole-word search for current tweets that contain all query terms."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.index = WordIndex(spark, f"{base_path}/words")

    def build(self, tweets: DataFrame) -> None:
        """Rebuild the index from ``tweets``."""
        self.index.build(self._store(tweets, current_tweets), is_current=True)

    def entries(self, requests: DataFrame) -> DataFrame:
        """Return the posting blocks that match each search's terms and date range."""
        terms = materialize(
            _explode_terms(_deduplicate_keyword_searches(requests), "keyword", "word")
        )
        first_day, last_day = terms.agg(
            F.min(utc_day("since")), F.max(utc_day("until"))
        ).first()
        blocks = self.index.table.read().filter(
            build_term_filter(terms, "word") & F.col("day").between(first_day, last_day)
        )
        return blocks.join(terms, "word").filter(
            F.col("day").between(utc_day("since"), utc_day("until"))
        )

    def search(self, requests: DataFrame) -> DataFrame:
        """Return all hits for each distinct keyword and period, keyed by its lowest ``request_id``."""
        postings = self.entries(requests).withColumn("tweet_id", F.explode("tweet_ids"))
        hits = (
            postings.groupBy("request_id", "since", "until", "terms", "tweet_id")
            .count()
            .filter("count = terms")
        )
        tweet_columns = ("user_id", "created_at", "text", "retweet_count", "retweet_id")
        return (
            self._fetch(hits, *tweet_columns)
            .filter(_IN_PERIOD)
            .select("request_id", "tweet_id", *tweet_columns)
        )


class EntitySearch(_IndexedSearch):
    """Search for tweet rows that contain a hashtag, mention or URL."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.index = EntityIndex(spark, f"{base_path}/entities")

    def build(self, tweets: DataFrame) -> None:
        """Rebuild the index from ``tweets``."""
        self.index.build(self._store(tweets))

    def search(self, requests: DataFrame, users: DataFrame) -> DataFrame:
        """For each distinct keyword and period, return the rows matching each entity (``kind``, ``value``) in it."""
        terms = materialize(
            explode_entities(
                _deduplicate_keyword_searches(requests).withColumnRenamed(
                    "keyword", "text"
                ),
                *_SEARCH_COLUMNS,
            )
        )
        entries = (
            self.index.table.read()
            .filter(build_term_filter(terms, "value"))
            .join(terms, ["kind", "value"])
        )
        hits = entries.filter("last_at >= since AND first_at <= until").select(
            *terms.columns, "tweet_id"
        )
        # Rows with the same id may have different text, so recheck each candidate row for the entity.
        entities_by_kind = F.create_map(
            F.lit("hashtag"), hashtags("text"), F.lit("mention"), mentions("text")
        )
        has_entity = F.array_contains(
            F.coalesce(entities_by_kind[F.col("kind")], urls("text")), F.col("value")
        )
        tweet_columns = ("user_id", "created_at", "text", "retweet_count")
        results = self._fetch(hits, *tweet_columns).filter(
            F.expr(_IN_PERIOD) & has_entity
        )
        return with_author_names(
            results.select("request_id", "kind", "value", "tweet_id", *tweet_columns),
            users,
            costly=True,
        )


class RankedSearch(_IndexedSearch):
    """BM25-ranked search over current original tweets, filtered by author name prefixes."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        sort_keys = ["word", "created_at"]
        self.postings = Table(
            spark,
            f"{base_path}/postings",
            _POSTINGS_SCHEMA,
            sort_by=sort_keys,
            compression="zstd",
        )
        self.vocabulary = Table(
            spark, f"{base_path}/vocabulary", _VOCABULARY_SCHEMA, sort_by=["word"]
        )
        self.names = Table(
            spark,
            f"{base_path}/names",
            {"term": "string", "user_id": "bigint"},
            sort_by=["term"],
        )

    def build(self, tweets: DataFrame, users: DataFrame) -> None:
        """Rebuild the word and name indexes. Statistics are stored once per word and joined only for query terms."""
        corpus = self._store(
            tweets, lambda df: originals(current_tweets(df)).filter(has_words("text"))
        )
        corpus, corpus_stats = materialize_measuring(
            corpus.select(
                "tweet_id", "user_id", "created_at", words("text").alias("words")
            ),
            size=F.count("*"),
            mean_length=F.coalesce(F.avg(F.size("words")), F.lit(1.0)),
        )
        doc_terms = corpus.select(F.explode(F.array_distinct("words")).alias("word"))
        doc_freqs = doc_terms.groupBy("word").agg(F.count("*").alias("holders"))
        self.vocabulary.replace(
            doc_freqs.withColumns(
                {name: F.lit(value) for name, value in corpus_stats.items()}
            )
        )
        postings = explode_word_counts(corpus.withColumn("length", F.size("words")))
        self.postings.replace(
            range_partition_by_keys(postings, "word", "created_at", "tweet_id")
        )
        release(corpus)
        terms = F.array_distinct(words(F.concat_ws(" ", "name", "screen_name")))
        self.names.replace(
            range_partition_by_keys(
                users.select(F.explode(terms).alias("term"), "user_id"),
                "term",
                "user_id",
            )
        )

    def search(self, requests: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
        """Return the top tweets for each valid request that match its period, author filter and any keyword term."""
        if self.vocabulary.version() == NEVER_WRITTEN:
            raise ValueError(
                f"There is no index at {self.vocabulary.path}; build it first"
            )
        valid_requests = materialize(
            _with_period_bounds(get_valid_requests(requests)).withColumn(
                "by_anyone", ~has_words("username")
            )
        )
        terms = _explode_terms(valid_requests, "keyword", "word").select(
            *_SEARCH_COLUMNS, "by_anyone", "word"
        )
        term_filter = build_term_filter(terms, "word")
        terms = materialize(
            self.vocabulary.read().filter(term_filter).join(terms, "word")
        )
        postings = (
            self.postings.read()
            .filter(term_filter)
            .join(terms, "word")
            .filter(_IN_PERIOD)
        )
        score = compute_bm25_term_score(
            *map(F.col, ("count", "holders", "length", "size", "mean_length"))
        )
        scored = postings.groupBy("request_id", "by_anyone", "user_id", "tweet_id").agg(
            F.sum(score).alias("score")
        )
        candidates = lookup_join(
            scored,
            materialize(self._authors(valid_requests)),
            ["request_id", "user_id"],
            costly=True,
        )
        top_hits = top_per_group(
            candidates.filter("by_anyone OR is_sought"),
            "request_id",
            get_score_order(),
            limit,
        )
        results = self._fetch(top_hits, "created_at", "text")
        return results.select(
            "request_id", "rank", "tweet_id", "user_id", "created_at", "text", "score"
        )

    def _authors(self, requests: DataFrame) -> DataFrame:
        """For each request, flag users for whom every ``username`` term prefixes a word of their name or handle."""
        query_terms = _explode_terms(requests, "username", "term").select(
            "request_id", "terms", "term"
        )
        names = self.names.read().filter(
            build_term_filter(query_terms, "term", as_prefixes=True)
        )
        prefixes = names.withColumn(
            "lengths", query_terms.agg(F.collect_set(F.length("term"))).scalar()
        ).selectExpr(
            "user_id",
            "explode_outer(transform(lengths, length -> left(term, length))) AS term",
        )
        matched = prefixes.join(query_terms, "term").groupBy("request_id", "user_id")
        return matched.agg(
            (F.count_distinct("term") == F.max("terms")).alias("is_sought")
        )


def _with_period_bounds(requests: DataFrame) -> DataFrame:
    bounds = {
        "since": parse_form_time("time_period_start"),
        "until": parse_form_time("time_period_end"),
    }
    return requests.withColumns(bounds)


def _deduplicate_keyword_searches(requests: DataFrame) -> DataFrame:
    searches = _with_period_bounds(get_valid_requests(requests)).groupBy(
        "keyword", "since", "until"
    )
    return searches.agg(F.min("request_id").alias("request_id"))


def _explode_terms(searches: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Explode the distinct words of ``input_col`` into ``output_col``, with their count in ``terms``."""
    terms = F.array_distinct(words(input_col))
    return searches.withColumn("terms", F.size(terms)).withColumn(
        output_col, F.explode(terms)
    )
