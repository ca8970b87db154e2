"""JDBC reader and writer for the tweet table in a relational database."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import datetime
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import DAY, MINUTE, period_number, format_utc
from feedlens.schemas import TWEETS, Fields
from feedlens.sources.tables import NEVER_WRITTEN, resolve_load_name, create_empty_df
from feedlens.workspace import new_scratch_path

_MAX_STAGING_ATTEMPTS = 3

# String-to-timestamp casts with no time zone conversion: the standard SQL form and per-dialect overrides.
_STANDARD_TIME_CAST = "CAST(CAST({} AS VARCHAR(26)) AS TIMESTAMP)"
_TIME_CASTS = {
    "derby": "TIMESTAMP(CAST({} AS VARCHAR(26)))",
    "mysql": "CAST({} AS DATETIME(6))",
    "sqlserver": "CAST({} AS DATETIME2)",
}


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new, empty Derby database in the scratch folder. Only this process can open it."""
    scratch_uri = urlparse(new_scratch_path(spark))
    if not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ) or scratch_uri.scheme not in ("", "file"):
        raise ValueError(
            "Set FEEDLENS_JDBC_URL to a database that every executor can reach"
        )
    return f"jdbc:derby:{scratch_uri.path}/database;create=true"


class DatabaseTable:
    """A JDBC tweet table with no primary key and the same ``read`` and ``append`` interface as a Parquet ``Table``.

    Spark's JDBC writer commits per task, so a lost executor can leave missing or duplicate rows. Each load is
    therefore written to a staging table first. A single transaction then copies the rows, validates the row
    count and records the load name in ``<name>_loads``.

    ``created_at`` is stored in UTC, regardless of the time zone of the cluster's JVMs.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "tweet",
        *,
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.name = name
        self.connections = connections
        self.options = {"batchsize": "5000", "fetchsize": "5000", **(options or {})}
        self._ledger = f"{name}_loads"
        self._jvm = spark.sparkContext._jvm
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._columns = {
            column: self._dialect.quoteIdentifier(column) for column in TWEETS
        }

    def read(self, time_range: tuple[datetime, datetime] | None = None) -> DataFrame:
        """Read the table, optionally filtered to a UTC time range, using one connection per ID range.

        Filters on IDs and counters are also pushed down. Returns an empty DataFrame if the table does not exist.
        """
        if not self._exists():
            return create_empty_df(self.spark, TWEETS)
        ts_col = self._columns["created_at"]
        from_clause = f"{self.name} t"
        if time_range:
            start, end = (
                self._as_time(f"'{bound.replace(tzinfo=None).isoformat(' ')}'")
                for bound in time_range
            )
            from_clause += f" WHERE {ts_col} BETWEEN {start} AND {end}"
        subquery = f"(SELECT t.*, {{fn HOUR({ts_col})}} * 60 + {{fn MINUTE({ts_col})}} AS minute_of_day FROM {from_clause}) t"
        df = self.spark.read.jdbc(
            self.url,
            subquery,
            predicates=self._id_ranges(from_clause),
            properties=self.options,
        )

        # JDBC reads timestamps as local time, which shifts values in a DST gap forward. Correct them with minute_of_day.
        local_ts = F.from_utc_timestamp(
            "created_at", self._jvm.java.util.TimeZone.getDefault().getID()
        )
        shift_minutes = F.pmod(
            period_number(local_ts, MINUTE) - F.col("minute_of_day"),
            F.lit(DAY // MINUTE),
        )
        created_at = local_ts - F.make_dt_interval(mins=shift_minutes.cast("int"))
        # The database collation may be case-insensitive, so use a no-op concat to block pushdown of string predicates.
        string_cols = {
            name: F.concat(name, F.lit(""))
            for name, data_type in TWEETS.items()
            if data_type == "string"
        }
        return df.withColumns({"created_at": created_at, **string_cols}).select(*TWEETS)

    def version(self) -> str:
        """Return a version string that changes whenever rows are appended."""
        return f"{self._count(self.name)} rows" if self._exists() else NEVER_WRITTEN

    def has_load(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        self._create(
            self._ledger,
            {"load_name": "string"},
            createTableColumnTypes="load_name VARCHAR(150)",
        )
        predicate = f"{self._dialect.quoteIdentifier('load_name')} = '{resolve_load_name(load_name)}'"
        return self._count(f"{self._ledger} WHERE {predicate}") > 0

    def append(self, df: DataFrame, load_name: str | None = None) -> None:
        """Append the rows atomically, creating the table if needed. Skip the load if it is already committed."""
        load_name = resolve_load_name(load_name)
        if self.has_load(load_name):
            return
        if not self._exists():
            self._create_with_indexes()
        expected_count = df.count()
        for _ in range(_MAX_STAGING_ATTEMPTS):
            with self._staged(df) as staging_table:
                if self._publish(staging_table, load_name, expected_count):
                    return
        raise RuntimeError(
            f"Rerun tasks doubled rows in each of {_MAX_STAGING_ATTEMPTS} attempts; nothing was appended"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write the rows to a new staging table, yield its name and drop it on exit.

        Timestamps are written as strings so that JDBC does not convert them to local time.
        """
        staging_df = df.withColumn("created_at", format_utc("created_at")).select(
            *TWEETS
        )
        staging_table = f"{self.name}_{uuid4().hex[:16]}"
        self._create(staging_table, TWEETS | {"created_at": "string"})
        try:
            writer = staging_df.write.option("numPartitions", self.connections)
            writer.jdbc(self.url, staging_table, mode="append", properties=self.options)
            yield staging_table
        finally:
            with self._transaction() as (statement, commit):
                statement.executeUpdate(f"DROP TABLE {staging_table}")
                commit()

    def _publish(self, staging_table: str, load_name: str, expected_count: int) -> bool:
        exprs = self._columns | {
            "created_at": self._as_time(self._columns["created_at"])
        }
        insert_sql = f"INSERT INTO {self.name} ({', '.join(self._columns.values())}) SELECT {', '.join(exprs.values())}"
        with self._transaction() as (statement, commit):
            if (
                statement.executeLargeUpdate(f"{insert_sql} FROM {staging_table}")
                != expected_count
            ):
                return False
            statement.executeUpdate(
                f"INSERT INTO {self._ledger} VALUES ('{load_name}')"
            )
            commit()
            return True

    def _as_time(self, expr: str) -> str:
        return _TIME_CASTS.get(self.url.split(":")[1], _STANDARD_TIME_CAST).format(expr)

    def _id_ranges(self, from_clause: str) -> list[str]:
        """Build the JDBC partition predicates on ``tweet_id``.

        IDs are skewed towards recent values, so the boundaries are spread around the mean and the first range
        has no lower bound.
        """
        tweet_id = self._columns["tweet_id"]
        with self._transaction() as (statement, _):
            result = statement.executeQuery(
                f"SELECT AVG(CAST({tweet_id} AS DECIMAL(27))), MAX({tweet_id}) FROM {from_clause}"
            )
            result.next()
            mean_id = result.getLong(1)
            max_id = result.getLong(2)
        stride = 2 * (max_id - mean_id) // self.connections
        bounds = sorted(
            {
                max(max_id - stride * step, 1 - 2**63)
                for step in range(1, self.connections)
            }
        )
        if not bounds:
            return ["1 = 1"]
        inner_predicates = [
            f"{tweet_id} > {low} AND {tweet_id} <= {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{tweet_id} <= {bounds[0]}",
            *inner_predicates,
            f"{tweet_id} > {bounds[-1]}",
            f"{tweet_id} IS NULL",
        ]

    def _exists(self) -> bool:
        jdbc = self._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(
            self.url, self.name, self._jvm.PythonUtils.toScalaMap(self.options)
        )
        with self._transaction() as (statement, _):
            return jdbc.JdbcUtils.tableExists(statement.getConnection(), options)

    def _create_with_indexes(self) -> None:
        self._create(self.name, TWEETS)
        with self._transaction() as (statement, commit):
            for column in ("tweet_id", "created_at"):
                index_name = f"{self.name.rpartition('.')[2]}_by_{column}"
                statement.executeUpdate(
                    f"CREATE INDEX {index_name} ON {self.name} ({self._columns[column]})"
                )
            commit()

    def _create(self, table: str, fields: Fields, **options: str) -> None:
        writer = create_empty_df(self.spark, fields).write.options(**options)
        writer.jdbc(self.url, table, mode="append", properties=self.options)

    def _count(self, from_clause: str) -> int:
        with self._transaction() as (statement, _):
            # COUNT(*) returns a 32-bit integer in some databases and could overflow.
            result = statement.executeQuery(
                f"SELECT SUM(CAST(1 AS DECIMAL(19))) FROM {from_clause}"
            )
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator[tuple[Any, Callable[[], None]]]:
        """Yield a JDBC statement and a commit function. Uncommitted changes are rolled back on exit."""
        scala_map = self._jvm.PythonUtils.toScalaMap(self.options)
        options = self._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.name, scala_map
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement(), connection.commit
            finally:
                connection.rollback()
