"""Parquet tables with atomic, idempotent writes.

Each write goes to a new subdirectory, a *commit*, which becomes visible once Spark writes its ``_SUCCESS`` marker.
Files are never overwritten or deleted, so a failed write leaves the table unchanged and existing readers keep
their snapshot. A write may specify a *load name* as an idempotency key: retrying an already committed load is a
no-op, which makes jobs safe to restart. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.joins import can_broadcast
from feedlens.schemas import DAY_COLUMN, Fields, to_schema_ddl
from feedlens.sources import filesystem

NEVER_WRITTEN = "never written"

_LOAD_NAME_PATTERN = r"[A-Za-z0-9_.-]{1,150}"
_COMMIT_NAME_PATTERN = re.compile(
    rf"commit-(?P<number>\d+)-(?P<kind>since|over)-(?P<since>\d+)-[0-9a-f]+-(?P<load>{_LOAD_NAME_PATTERN})"
)
# Commits of at least this size are not compacted: saving one directory does not justify the rewrite.
_LARGE_COMMIT_BYTES = 1 << 30
# Small Parquet pages let a lookup in a sorted table skip most of each file.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


def resolve_load_name(load_name: str | None) -> str:
    """Validate and return the load name, or generate a unique one if none is given."""
    if load_name is not None and not re.fullmatch(_LOAD_NAME_PATTERN, load_name):
        raise ValueError(
            f"A load's name takes up to 150 letters, digits, '_', '.' and '-', unlike {load_name!r}"
        )
    return load_name or uuid4().hex


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create a DataFrame with the given fields that Spark's optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in fields.items())
        )
        .limit(0)
    )


def conform_to_schema(df: DataFrame, fields: Fields) -> DataFrame:
    """Select the given fields in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in fields.items())
    )


class _Commit(NamedTuple):
    """A completed write that covers commits ``since`` through ``number``, superseding the earlier ones."""

    number: int
    since: int
    load: str
    path: str
    overrides: bool = False


class Table:
    """A table that supports appends and full overwrites.

    Pre-existing files at ``path`` are its initial data; if they are in partition directories, the table is
    read-only. With ``merge_every=n``, every n-th append compacts the preceding small appends (every n^2-th compacts
    those results, and so on), which limits the directories to scan. ``sort_by`` sorts each file to speed up lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        *,
        sort_by: Sequence[str] = (),
        merge_every: int | None = None,
        format: str = "parquet",
        compression: str | None = None,
    ) -> None:
        if merge_every is not None and merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark = spark
        self.path = path.rstrip("/")
        self.fields = fields
        self.sort_by = sort_by
        self.merge_every = merge_every
        self.format = format
        self.compression = compression

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self._live(self._commits()))

    def version(self) -> str:
        """Return a version string that changes on every write and on any change to the initial data files."""
        live_commits = self._live(self._commits())
        if not live_commits:
            return NEVER_WRITTEN
        fingerprint = (
            filesystem.compute_fingerprint(self.spark, self.path)
            if live_commits[0].number == 0
            else ""
        )
        return fingerprint + live_commits[-1].path.removeprefix(self.path)

    def has_load(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return any(commit.load == load_name for commit in self._commits())

    def last_load(self) -> str | None:
        """Return the load name of the latest commit, if any."""
        commits = self._commits()
        return commits[-1].load if commits else None

    def append(self, df: DataFrame, load_name: str | None = None) -> None:
        """Append ``df``, unless this load has already been committed."""
        self._commit(df, resolve_load_name(load_name), replace=False)

    def replace(self, df: DataFrame, load_name: str | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        self._commit(df, resolve_load_name(load_name), replace=True)

    def superseded(self) -> list[str]:
        """List commit directories that new readers no longer use. Delete them once their loads will not be retried."""
        commits = self._commits()
        live_commits = self._live(commits)
        return [
            commit.path
            for commit in commits
            if commit.number > 0 and commit not in live_commits
        ]

    def _commit(
        self, df: DataFrame, load_name: str, *, replace: bool, overrides: bool = False
    ) -> None:
        commits = self._commits()
        if any(commit.load == load_name for commit in commits):
            return
        if (
            commits
            and commits[0].number == 0
            and any("=" in n for n in filesystem.list_names(self.spark, self.path))
        ):
            raise ValueError(
                f"{self.path} is partitioned, and only a table divided by {DAY_COLUMN} can be written to"
            )
        number = commits[-1].number + 1 if commits else 1
        df = conform_to_schema(df, self.fields)
        since = 0 if replace else number
        candidates = [
            c
            for c in reversed(self._live(commits))
            if c.number > number - self._span(number)
        ]
        to_compact = (
            []
            if replace
            else list(takewhile(lambda c: self._can_take_in(c, overrides), candidates))[
                ::-1
            ]
        )
        if to_compact:
            df = self._merge(to_compact, df)
            since = to_compact[0].since
            df = df.repartitionByRange(*self.sort_by) if self.sort_by else df
        writer = (
            df.sortWithinPartitions(*self.sort_by).write.options(
                **_SORTED_WRITE_OPTIONS
            )
            if self.sort_by
            else df.write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        if self.compression:
            writer.option("compression", self.compression)
        kind = "over" if overrides else "since"
        writer.save(
            f"{self.path}/commit-{number:08d}-{kind}-{since:08d}-{uuid4().hex[:8]}-{load_name}",
            self.format,
        )

    def _can_take_in(self, commit: _Commit, overrides: bool) -> bool:
        return (
            commit.overrides == overrides
            and filesystem.get_size_in_bytes(self.spark, commit.path)
            < _LARGE_COMMIT_BYTES
        )

    def _span(self, commit_number: int) -> int:
        span = 1
        while self.merge_every and commit_number % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _merge(self, commits: Sequence[_Commit], df: DataFrame) -> DataFrame:
        return self._scan(commits).unionByName(df)

    def _commits(self) -> list[_Commit]:
        if filesystem.is_file(self.spark, self.path):
            return [_Commit(0, 0, "", self.path)]
        names = filesystem.list_names(self.spark, self.path)
        has_initial_data = any(
            not name.startswith(("commit-", "_", ".")) for name in names
        )
        commits = [_Commit(0, 0, "", self.path)] if has_initial_data else []
        attempts_by_number: dict[int, list[_Commit]] = {}
        for match in filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names)):
            path = f"{self.path}/{match[0]}"
            commit = _Commit(
                int(match["number"]),
                int(match["since"]),
                match["load"],
                path,
                match["kind"] == "over",
            )
            attempts_by_number.setdefault(commit.number, []).append(commit)
        for number, attempts in sorted(attempts_by_number.items()):
            # The next number is only assigned after this one commits, so a single attempt needs no _SUCCESS check.
            known_committed = len(attempts) == 1 and number + 1 in attempts_by_number
            commits += [
                c
                for c in attempts
                if known_committed
                or filesystem.is_file(self.spark, f"{c.path}/_SUCCESS")
            ]
        if len({commit.number for commit in commits}) < len(commits):
            raise RuntimeError(
                f"Two writers have written to {self.path} at the same time"
            )
        return commits

    @staticmethod
    def _live(commits: Sequence[_Commit]) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for commit in reversed(commits):
            if not live_commits or commit.number < live_commits[-1].since:
                live_commits.append(commit)
        return live_commits[::-1]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.fields)
        paths = [filesystem.escape_glob(commit.path) for commit in commits]
        return self.spark.read.load(paths, self.format, to_schema_ddl(self.fields))


class TweetTable(Table):
    """A tweet table that supports appends and merges. Merged rows supersede earlier rows with the same tweet id."""

    def __init__(self, spark: SparkSession, path: str, fields: Fields) -> None:
        super().__init__(spark, path, fields, sort_by=["tweet_id"], merge_every=8)

    def merge(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        load_name: str | None = None,
    ) -> None:
        """Upsert ``df`` by tweet id, leaving one row per tweet.

        After an append, this applies ``deduplicate`` and rewrites the table. After a merge, it writes only ``df``.
        """
        live_commits = self._live(self._commits())
        needs_rewrite = not all(commit.overrides for commit in live_commits)
        df = (
            self._laid_over(deduplicate(self._scan(live_commits)), df)
            if needs_rewrite
            else df
        )
        self._commit(
            df, resolve_load_name(load_name), replace=needs_rewrite, overrides=True
        )

    def _merge(self, commits: Sequence[_Commit], df: DataFrame) -> DataFrame:
        return (
            self._laid_over(self._scan(commits), df)
            if commits[0].overrides
            else super()._merge(commits, df)
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        merge_indices = [
            index for index, commit in enumerate(commits) if index and commit.overrides
        ]
        if not merge_indices:
            return super()._scan(commits)
        last_merge_index = merge_indices[-1]
        merged = self._laid_over(
            self._scan(commits[:last_merge_index]),
            super()._scan([commits[last_merge_index]]),
        )
        return merged.unionByName(super()._scan(commits[last_merge_index + 1 :]))

    def _laid_over(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = base.join(updates.select("tweet_id"), "tweet_id", "left_anti")
        return updates.select(*self.fields).unionByName(
            unchanged, allowMissingColumns=True
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only its own rows.

    A newer row fully replaces the older one, including with nulls, except for the columns in ``combine``. Those are
    aggregated over all rows for the key; for example, ``{"seen": F.sum("seen")}`` maintains a running total.
    ``keep`` is a SQL predicate selecting the merged rows to retain, for cases where totals can cancel out.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        keys: Sequence[str],
        *,
        combine: Mapping[str, Column] | None = None,
        keep: str = "true",
        merge_every: int = 8,
    ) -> None:
        super().__init__(spark, path, fields, sort_by=keys, merge_every=merge_every)
        self.keys = keys
        self.combine = combine or {}
        self.keep = keep

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to ``columns``. Key filters are pushed down.

        As long as the upserted keys are small enough to broadcast, unchanged rows are not shuffled.
        """
        columns = list(columns or self.fields)
        base, *upserts = [
            self._scan([commit]) for commit in self._live(self._commits())
        ] or [self._scan([])]
        if not upserts:
            return base.select(*columns)
        upserted_keys = reduce(
            DataFrame.union, (df.select(*self.keys) for df in upserts)
        )
        if not can_broadcast(upserted_keys):
            return self._overlay([base, *upserts]).select(*columns)
        join_condition = [
            base[name].eqNullSafe(upserted_keys[name]) for name in self.keys
        ]
        if self.keep != "true" or self.combine.keys() & set(columns):
            upserts.insert(0, base.join(upserted_keys, join_condition, "left_semi"))
        changed = self._overlay(upserts) if len(upserts) > 1 else upserts[0]
        return (
            base.join(upserted_keys, join_condition, "left_anti")
            .unionByName(changed)
            .select(*columns)
        )

    def upsert(self, df: DataFrame, load_name: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys, unless this load has already been committed."""
        self.append(df, load_name)

    def _merge(self, commits: Sequence[_Commit], df: DataFrame) -> DataFrame:
        return self._overlay([*(self._scan([commit]) for commit in commits), df])

    def _can_take_in(self, commit: _Commit, overrides: bool) -> bool:
        return True

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        unioned = reduce(
            DataFrame.unionByName,
            (df.selectExpr("*", f"{n} AS _layer") for n, df in enumerate(layers)),
        )
        agg_exprs = [
            (
                self.combine[name].alias(name)
                if name in self.combine
                else F.expr(f"max_by(`{name}`, _layer) AS `{name}`")
            )
            for name in self.fields
            if name not in self.keys
        ]
        return (
            unioned.groupBy(*self.keys)
            .agg(*agg_exprs)
            .filter(self.keep)
            .select(*self.fields)
        )
