"""Persistent result caches that serve repeated requests without rerunning the search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.jobs.searching import spec_to_request, report_malformed
from feedlens.operators.drilldown import (
    POST_ENTRY_COLUMNS,
    RETWEET_ENTRY_COLUMNS,
    coalesce_to_empty_array,
)
from feedlens.operators.joins import lookup_join
from feedlens.operators.pruning import build_term_filter
from feedlens.operators.requests import (
    run_searches,
    get_distinct_searches,
    build_full_results,
)
from feedlens.operators.search import (
    RESULT_AUTHOR_COLUMNS,
    RESULT_TWEET_COLUMNS,
    SearchSpec,
)
from feedlens.schemas import SEARCH_FORM, TWEETS, USERS, Fields, to_struct_ddl
from feedlens.sources.store import Store
from feedlens.sources.tables import KeyedTable, Table, resolve_load_name
from feedlens.workspace import materialize, materialize_with_count, repartition_if_small

_HIT_SCHEMA = {
    "rank": "int",
    "tweet_id": "bigint",
    "user_id": "bigint",
    "name": "string",
    "metric_value": "bigint",
}
_SAVED_SEARCH_SCHEMA = SEARCH_FORM | {
    "search_id": "bigint",
    "store_version": "string",
    "answer": f"array<{to_struct_ddl(_HIT_SCHEMA)}>",
}
_FORM_COLUMNS = list(SEARCH_FORM)


class SavedSearches:
    """A cache with one row per distinct request, containing its top 100 hits and the store version they came from.

    Requests share a row only if all six form fields match (case-sensitive). Results from an older store version
    are never served: they are recomputed and replaced. A ``request_id`` must not be reused for a different
    request.
    """

    def __init__(self, store: Store, path: str) -> None:
        self.store = store
        self.table = KeyedTable(
            store.spark,
            path,
            _SAVED_SEARCH_SCHEMA,
            _FORM_COLUMNS,
            combine={"search_id": F.min("search_id")},
        )

    def serve(self, requests: DataFrame) -> DataFrame:
        """Return each valid request's ``answer`` and ``search_id``, the id of the first request for that search."""
        report_malformed(requests, f"{self.table.path}/_refused")
        self._bring_up_to_date(get_distinct_searches(requests))
        return lookup_join(requests, self.table.read(), _FORM_COLUMNS, "inner").select(
            "request_id", "search_id", "answer"
        )

    def refresh(self) -> DataFrame:
        """Recompute stale results and return the tweets that ``entered``, ``left``, or moved ``up`` or ``down``."""
        snapshot = self.table.read()
        self._bring_up_to_date(snapshot.select(*_FORM_COLUMNS, "search_id"))
        old_ranks = _get_best_ranks(snapshot, "old_rank")
        new_ranks = _get_best_ranks(self.table.read(), "new_rank")
        ranks = old_ranks.join(new_ranks, ["search_id", "tweet_id"], "full")
        return ranks.withColumn("movement", _classify_rank_change()).filter(
            "movement IS NOT NULL"
        )

    def _bring_up_to_date(self, searches: DataFrame) -> None:
        # Read the version before the tables, so that an import in between leaves the results marked as stale.
        version = self.store.version()
        fresh_entries = self.table.read().filter(F.col("store_version") == version)
        cache_misses, miss_count = materialize_with_count(
            searches.join(fresh_entries, _FORM_COLUMNS, "left_anti")
        )
        if not miss_count:
            return
        hits = run_searches(
            cache_misses,
            repartition_if_small(self.store.read_tweets()),
            self.store.read_users(),
        )
        results = hits.groupBy("search_id").agg(
            F.sort_array(F.collect_list(F.struct(*_HIT_SCHEMA))).alias("answer")
        )
        updates = cache_misses.join(results, "search_id", "left")
        self.table.upsert(
            updates.withColumns(
                {
                    "answer": coalesce_to_empty_array("answer"),
                    "store_version": F.lit(version),
                }
            )
        )


class SavedResults:
    """A cache of the full result rows for each distinct search, including the author and both drill-downs.

    The cache key is a hash of the six form fields and the store version, so stale rows are never served.
    Rows become visible only once the search is recorded as complete, which also allows caching empty results.
    """

    def __init__(self, store: Store, base_path: str) -> None:
        self.store = store
        self.folder = base_path
        key_schema = {"key": "string", "load": "string"}
        self._result = {"rank": "int"} | _get_field_types(
            RESULT_TWEET_COLUMNS + RESULT_AUTHOR_COLUMNS
        )
        for name, entry_columns in (
            ("retweets", RETWEET_ENTRY_COLUMNS),
            ("posts", POST_ENTRY_COLUMNS),
        ):
            self._result[name] = (
                f"array<{to_struct_ddl(_get_field_types(entry_columns))}>"
            )
        self._rows = Table(
            store.spark,
            f"{base_path}/rows",
            key_schema | self._result,
            sort_by=["key", "rank"],
            merge_every=8,
        )
        self._answered = Table(
            store.spark,
            f"{base_path}/answered",
            key_schema,
            sort_by=["key"],
            merge_every=8,
        )

    def search(self, spec: SearchSpec) -> DataFrame:
        """Return the results of one search, computing them only if not cached for the current store version."""
        return self.serve(spec_to_request(self.store.spark, spec)).drop("request_id")

    def serve(self, requests: DataFrame) -> DataFrame:
        """Return the result rows for each distinct valid request, keyed by its lowest ``request_id``."""
        report_malformed(requests, f"{self.folder}/refused")
        cache_key = F.sha2(
            F.to_json(F.array(*_FORM_COLUMNS, F.lit(self.store.version()))), 256
        )
        searches = materialize(
            get_distinct_searches(requests).withColumn("key", cache_key)
        )
        key_filter = build_term_filter(searches, "key")
        cache_misses, miss_count = materialize_with_count(
            searches.join(self._answered.read().filter(key_filter), "key", "left_anti")
        )
        if miss_count:
            results = build_full_results(
                cache_misses,
                repartition_if_small(self.store.read_tweets()),
                self.store.read_users(),
            )
            search_keys = cache_misses.select(
                "search_id", "key", F.lit(resolve_load_name(None)).alias("load")
            )
            self._rows.append(results.join(search_keys, "search_id"))
            self._answered.append(search_keys)
        completed_searches = searches.join(
            self._answered.read().filter(key_filter), "key"
        )
        cached_results = (
            self._rows.read()
            .filter(key_filter)
            .join(completed_searches, ["key", "load"])
        )
        return cached_results.selectExpr("search_id AS request_id", *self._result)


def _get_field_types(names: tuple[str, ...]) -> Fields:
    return {name: (USERS | TWEETS)[name] for name in names}


def _get_best_ranks(searches: DataFrame, output_col: str) -> DataFrame:
    return (
        searches.select("search_id", F.inline("answer"))
        .groupBy("search_id", "tweet_id")
        .agg(F.min("rank").alias(output_col))
    )


def _classify_rank_change() -> Column:
    return F.expr(
        """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' END"""
    )
