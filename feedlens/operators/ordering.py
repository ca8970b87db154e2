"""Top-N queries, row numbering and running aggregates that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.joins import Keys, to_key_list
from feedlens.workspace import materialize

Order = Sequence[Column | str]


def descending(cols: Sequence[str]) -> list[Column]:
    """Return a descending, nulls-last sort expression for each column."""
    return [F.desc(name) for name in cols]


def get_top_n(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``rank``. The window is applied after the limit."""
    top = rows.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_per_group(rows: DataFrame, group: Keys, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per task.
    This only applies up to ``windowGroupLimitThreshold``; larger limits fall back to :func:`with_row_numbers`.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_numbers(rows, group, order).select(
            *rows.columns, F.col("position").cast("int").alias("rank")
        )
    else:
        ranked = rows.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*to_key_list(group)).orderBy(*order)
            ),
        )
    return ranked.filter(F.col("rank") <= limit)


def collect_in_rank_order(col_name: str) -> Column:
    """Collect a column from :func:`top_per_group` into an array ordered by ``rank``."""
    return F.sort_array(F.collect_list(F.struct("rank", col_name)))[col_name]


def _select_row_per_key(
    rows: DataFrame, keys: Keys, row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    keys = to_key_list(keys)
    aggregated = rows.groupBy(*keys).agg(row_agg.alias("_row"), *extra_aggs)
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def _pack_non_key_columns(rows: DataFrame, keys: Keys) -> Column:
    return F.struct(*(name for name in rows.columns if name not in to_key_list(keys)))


def get_last_per_key(
    rows: DataFrame, keys: Keys, order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the maximum ``order`` per key, plus ``extra_aggs`` computed over all of the key's rows."""
    return _select_row_per_key(
        rows, keys, F.max_by(_pack_non_key_columns(rows, keys), order), extra_aggs
    )


def get_first_per_key(
    rows: DataFrame, keys: Keys, order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the minimum ``order`` per key, plus ``extra_aggs`` computed over all of the key's rows."""
    return _select_row_per_key(
        rows, keys, F.min_by(_pack_non_key_columns(rows, keys), order), extra_aggs
    )


def partition_by_range(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows into sorted partitions of similar size, adding the partition ID as ``_slice``.

    Range boundaries are sampled, so materialize or cache the result before reusing it.
    """
    # Break ties by source partition ID so that even large numbers of identical rows are split across partitions.
    tagged = rows.withColumn("_slice", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*order, "_slice").sortWithinPartitions(
        *order
    )
    return partitioned.withColumn("_slice", F.spark_partition_id())


def with_row_numbers(rows: DataFrame, group: Keys, order: Order) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Groups can be any size, and an empty ``group`` numbers the whole table. Large groups span several range
    partitions, whose offsets are computed from just one count per partition and group. Group keys must
    not be null.
    """
    group = to_key_list(group)
    partitioned = materialize(
        partition_by_range(rows, [*group, *order]).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    stats = partitioned.groupBy(*group, "_slice").agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    )
    running_window = Window.partitionBy(*group).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = stats.select(
        *group,
        "_slice",
        (F.sum("size").over(running_window) - F.col("size") - F.col("first") + 1).alias(
            "_shift"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    if not group:
        # Safe to broadcast: one row per shuffle partition, regardless of data size.
        offsets = F.broadcast(offsets)
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return partitioned.join(offsets, [*group, "_slice"]).select(
        *rows.columns, position, "group_size"
    )


def with_preceding_max(
    partitioned: DataFrame, order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over all preceding rows as ``output_col``.

    ``partitioned`` must be a materialized or cached result of :func:`partition_by_range`.
    """
    frame = (Window.unboundedPreceding, -1)
    partition_max = partitioned.groupBy("_slice").agg(F.max(value_col).alias("_max"))
    preceding_max = partition_max.withColumn(
        "_max", F.max("_max").over(Window.orderBy("_slice").rowsBetween(*frame))
    )
    local_max = F.max(value_col).over(
        Window.partitionBy("_slice").orderBy(*order).rowsBetween(*frame)
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    joined = partitioned.join(F.broadcast(preceding_max), "_slice")
    return joined.withColumn(output_col, F.greatest(local_max, "_max")).drop(
        "_slice", "_max"
    )
