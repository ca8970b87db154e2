"""A tweet table with Hive-style daily partitions, suitable for large datasets and any Parquet reader."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.times import utc_day
from feedlens.schemas import DAY_COLUMN, Fields, to_schema_ddl
from feedlens.sources import filesystem
from feedlens.sources.tables import (
    NEVER_WRITTEN,
    conform_to_schema,
    resolve_load_name,
    create_empty_df,
)


class DayPartitionedTable:
    """A tweet table partitioned by ``created_date``. An append adds files only to the partitions it has rows for.

    Each load is fully staged under ``_loads``, which readers ignore, before its files are moved into place.
    Retrying a load moves any remaining files, so an interrupted job neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Fields) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.fields = fields | {DAY_COLUMN: "date"}

    def exists(self) -> bool:
        """Return whether the path holds a table partitioned by day."""
        names = filesystem.list_names(self.spark, self.path)
        return any(
            name.startswith(f"{DAY_COLUMN}=") or name == "_loads" for name in names
        )

    def read(self) -> DataFrame:
        """Read the table, including ``created_date``. Filtering on that column enables partition pruning."""
        if not self._days(self.path):
            return create_empty_df(self.spark, self.fields)
        return self.spark.read.schema(to_schema_ddl(self.fields)).parquet(
            filesystem.escape_glob(self.path)
        )

    def version(self) -> str:
        """Return a version string that changes whenever any writer adds a file."""
        return (
            filesystem.compute_fingerprint(self.spark, self.path)
            if self.exists()
            else NEVER_WRITTEN
        )

    def append(self, df: DataFrame, load_name: str | None = None) -> None:
        """Append the rows, partitioned by the UTC date of ``created_at``. Skip the load if it is already committed."""
        staging_path = f"{self.path}/_loads/load-{resolve_load_name(load_name)}"
        if not filesystem.is_file(self.spark, f"{staging_path}/_SUCCESS"):
            attempt_path = f"{self.path}/_loads/attempt-{resolve_load_name(None)}"
            output_df = conform_to_schema(
                df.withColumn(DAY_COLUMN, utc_day("created_at")), self.fields
            )
            # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
            writer = (
                output_df.hint("rebalance", DAY_COLUMN)
                .sortWithinPartitions(DAY_COLUMN, "tweet_id")
                .write
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(attempt_path, partitionBy=DAY_COLUMN)
            filesystem.move(self.spark, attempt_path, staging_path)
        for partition in self._days(staging_path):
            filesystem.make_folder(self.spark, f"{self.path}/{partition}")
            for name in filesystem.list_names(
                self.spark, f"{staging_path}/{partition}"
            ):
                filesystem.move(
                    self.spark,
                    f"{staging_path}/{partition}/{name}",
                    f"{self.path}/{partition}/{name}",
                )

    def _days(self, folder: str) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, folder)
            if name.startswith(f"{DAY_COLUMN}=")
        ]
