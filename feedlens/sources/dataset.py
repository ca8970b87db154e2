"""Readers for the folder of Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import (
    FEED_LINES,
    SEARCH_REQUESTS,
    TWEETS,
    URL_STATUS,
    USERS,
    to_schema_ddl,
)

TABLES = {
    "tweets": TWEETS,
    "users": USERS,
    "feed_lines": FEED_LINES,
    "url_status": URL_STATUS,
    "search_requests": SEARCH_REQUESTS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in :data:`TABLES`, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(to_schema_ddl(TABLES[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several of :data:`TABLES`, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
