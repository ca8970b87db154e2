"""Feed files: one JSON status per line, read in batch or as a stream."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import FEED_LINES, to_struct_ddl
from feedlens.sources import filesystem
from feedlens.workspace import new_scratch_path

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Spark pads part file numbers to five digits, so file names sort in row order only up to this limit.
_MAX_SORTABLE_FILES = 100_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A JSON Lines file, or a folder of them read recursively. Compressed files are supported.

    In a plain feed, each line is a status and has no ``line_id``. Arrival order is defined by file path, then
    by position within the file.

    In a ``stamped`` feed, the collector wraps each line in an envelope,
    ``{"line_id": ..., "file_name": ..., "raw_line": ...}``, and ``line_id`` defines the order.

    A file that was written in parallel may be a ``file=NAME`` folder of part files.
    """

    path: str
    stamped: bool = False

    def read(self, spark: SparkSession, files: list[str] | None = None) -> DataFrame:
        """Read the lines of the whole feed, or of a subset of its :meth:`files`."""
        paths = (
            [self.path] if files is None else list(map(filesystem.escape_glob, files))
        )
        return self._lines_of(
            _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(paths))
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List the ``path`` of every non-empty file without reading its contents."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        return files_df.select(
            F.regexp_replace("path", "(/file=[^/]*)/[^/]*$", "$1").alias("path")
        ).distinct()

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each new file. Pass each micro-batch's paths to :meth:`in_order`."""
        # With the default maxFileAge, Spark skips files over a week older than the newest one it has seen.
        reader = spark.readStream.format("binaryFile").options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        return reader.schema(_BINARY_FILE_SCHEMA).load(self.path).select("path")

    def in_order(
        self, spark: SparkSession, files: list[str], files_per_batch: int
    ) -> Iterator[DataFrame]:
        """Yield the lines of ``files`` in batches ordered by arrival, regardless of file modification times."""
        if not self.stamped or len(files) <= files_per_batch:
            yield from (
                self.read(spark, list(batch_files))
                for batch_files in batched(sorted(files), files_per_batch)
            )
            return
        # Line ID ranges of stamped files may overlap, so each batch is an ID range read from all files that overlap it.
        line_ids_df = (
            spark.read.options(**_TEXT_OPTIONS)
            .text(list(map(filesystem.escape_glob, files)))
            .selectExpr(
                "_metadata.file_path",
                "from_json(value, 'line_id bigint').line_id AS line_id",
            )
        )
        id_ranges = (
            line_ids_df.fillna(0)
            .groupBy("file_path")
            .agg(F.min("line_id"), F.max("line_id"))
            .collect()
        )
        starts = sorted(min_id for _, min_id, _ in id_ranges)[::files_per_batch]
        for start, end in zip(
            starts,
            [
                *(start - 1 for start in starts[1:]),
                max(max_id for *_, max_id in id_ranges),
            ],
        ):
            if batch_files := [
                unquote(path)
                for path, min_id, max_id in id_ranges
                if min_id <= end and max_id >= start
            ]:
                yield self.read(spark, batch_files).filter(
                    F.coalesce("line_id", F.lit(0)).between(start, end)
                )

    def _lines_of(self, text_df: DataFrame) -> DataFrame:
        """Convert raw text rows to ``line_id``, ``file_name``, ``raw_line`` and an ``arrival`` sort key."""
        if self.stamped:
            envelope = F.from_json(
                "value", to_struct_ddl(FEED_LINES), {"mode": "FAILFAST"}
            )
            lines_df = text_df.filter(F.col("value").rlike(r"\S")).select(
                F.inline(F.array(envelope))
            )
            envelope_error = F.raise_error(
                "A stamped feed needs line_id, file_name and raw_line on every line"
            )
            is_complete = F.expr(
                " AND ".join(f"{name} IS NOT NULL" for name in FEED_LINES)
            )
            return lines_df.withColumns(
                {
                    "raw_line": F.when(is_complete, F.col("raw_line")).otherwise(
                        envelope_error
                    ),
                    "arrival": F.col("line_id"),
                }
            )
        # Row IDs assigned directly after the scan follow line order within a split, even if the task is retried.
        arrival = F.struct(
            "file_path",
            "file_block_start",
            F.monotonically_increasing_id().alias("row"),
        )
        return text_df.select(
            F.lit(None).cast("bigint").alias("line_id"),
            F.col("file_path").alias("file_name"),
            F.expr(r"trim(TRAILING '\r' FROM value) AS raw_line"),
            arrival.alias("arrival"),
        )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select("value", "_metadata.file_path", "_metadata.file_block_start")


def replay_feed(archive_df: DataFrame, feed: Feed, deliveries: int) -> Iterator[int]:
    """Replay archived feed lines into the folder ``feed.path``, in ``line_id`` order.

    The lines are split into at most ``deliveries`` batches. Each batch is published atomically as a subfolder,
    then its index is yielded so that the caller can let a stream catch up.
    """
    spark = archive_df.sparkSession
    partitions_per_delivery = max(
        archive_df.rdd.getNumPartitions() // deliveries,
        spark.sparkContext.defaultParallelism,
    )
    partitions_per_delivery = min(
        partitions_per_delivery, _MAX_SORTABLE_FILES // deliveries
    )
    line_col = F.to_json(F.struct(*FEED_LINES)) if feed.stamped else F.col("raw_line")
    staging_path = new_scratch_path(spark)
    (
        archive_df.repartitionByRange(partitions_per_delivery * deliveries, "line_id")
        .withColumn(
            "delivery", F.floor(F.spark_partition_id() / partitions_per_delivery)
        )
        .sortWithinPartitions("delivery", "line_id")
        .select("delivery", line_col)
        .write.partitionBy("delivery")
        .text(staging_path)
    )
    filesystem.make_folder(spark, feed.path)
    staged_names = (
        name.removeprefix("delivery=")
        for name in filesystem.list_names(spark, staging_path)
    )
    for delivery_index in sorted(int(name) for name in staged_names if name.isdigit()):
        filesystem.move(
            spark,
            f"{staging_path}/delivery={delivery_index}",
            get_delivery_folder(feed, delivery_index),
        )
        yield delivery_index


def get_delivery_folder(feed: Feed, delivery_index: int) -> str:
    """Return the folder where :func:`replay_feed` publishes the given delivery."""
    return f"{feed.path}/delivery-{delivery_index:06d}"


def write_feed(archive_df: DataFrame, feed: Feed) -> Feed:
    """Write archived feed lines to ``feed`` in a single delivery."""
    for _ in replay_feed(archive_df, feed, deliveries=1):
        pass
    return feed


def write_feed_by_file(archive_df: DataFrame, path: str) -> Feed:
    """Write archived feed lines as a stamped feed partitioned by ``file_name``."""
    sorted_df = archive_df.repartitionByRange(
        "file_name", "line_id"
    ).sortWithinPartitions("file_name", "line_id")
    stamped_df = sorted_df.select(
        F.col("file_name").alias("file"), F.to_json(F.struct(*FEED_LINES))
    )
    stamped_df.write.partitionBy("file").text(path)
    return Feed(path, stamped=True)
