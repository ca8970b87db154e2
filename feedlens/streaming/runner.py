"""Parse a live feed once and fan out each micro-batch to any number of consumers."""

from collections.abc import Sequence
from concurrent.futures import Future
from contextlib import nullcontext
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.parsing import parse_lines
from feedlens.sources import filesystem
from feedlens.sources.feed import Feed
from feedlens.workspace import cached, scratch_scope


class Consumer(Protocol):
    """A sink that is updated incrementally from parsed feed lines."""

    def process(self, parsed: DataFrame, load_name: str) -> None:
        """Process one batch, using ``load_name`` as the idempotency key for every write.

        After a failure, Spark retries the batch with the same load name and committed writes are skipped. For the
        remaining writes to produce the same results, update a table only after all writes that depend on it.
        """


def start_feed_stream(
    spark: SparkSession,
    feed: Feed,
    consumers: Sequence[Consumer],
    checkpoint: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume a stream with trigger interval ``every`` (e.g. "1 minute"). If unset, stop once caught up.

    Spark would assign pending files to batches by modification time. Instead, each micro-batch takes all of them and
    passes them to the consumers in feed order, ``files_per_batch`` at a time. A file that arrives after later files
    have been loaded is ordered by when it arrived.
    """
    # The query id is stable for the lifetime of its checkpoint, so streams writing to one table never share load names.
    stream_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch uses the stream's cloned session. This setting lets small cached results coalesce into fewer files.
        batch.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        files = [row.path for row in batch.collect()]
        chunk_size = _checkpoint_batch_boundary(
            spark,
            f"{checkpoint}/cuts/{batch_id}",
            files_per_batch or max(len(files), 1),
        )
        for chunk_index, lines in enumerate(
            feed.in_order(batch.sparkSession, files, chunk_size)
        ):
            parsed = parse_lines(lines)
            with scratch_scope(spark), (
                cached(parsed) if len(consumers) > 1 else nullcontext()
            ):
                for consumer in consumers:
                    consumer.process(
                        parsed, f"{stream_id.result()}.run{chunk_index}.{batch_id}"
                    )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = feed.watch(spark).writeStream.foreachBatch(process_batch)
    stream = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    stream_id.set_result(stream.id)
    return stream


def _checkpoint_batch_boundary(
    spark: SparkSession, batch_dir: str, chunk_size: int
) -> int:
    """Save or restore a micro-batch's chunk size, so a retry splits it the same way even if the options changed."""
    if saved_sizes := filesystem.list_names(spark, batch_dir):
        return int(saved_sizes[0])
    filesystem.make_folder(spark, f"{batch_dir}/{chunk_size}")
    return chunk_size
