"""Estimate frequent values in a single pass, using sketches with a fixed number of counters per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With this many counters, estimates never undercount, and overcount by less than ``MAX_COUNT_ERROR`` of all rows.
_MAX_ITEMS_TRACKED = 12_000
MAX_COUNT_ERROR = 0.00025

_NUM_MERGE_GROUPS = 256


def get_merge_group_key() -> Column:
    """Return the grouping key for a first-stage sketch merge, so that no single task receives every sketch."""
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def estimate_frequent_values(
    df: DataFrame, group_col: str, min_support: float
) -> DataFrame:
    """Return each ``value`` found in at least a ``min_support`` fraction of its group's rows.

    Each row has the estimated ``count`` and the group's ``total``. Values less than ``MAX_COUNT_ERROR`` below the
    threshold may also be included.
    """
    if min_support < 2 * MAX_COUNT_ERROR:
        raise ValueError(
            f"The sketches cannot find values with a share below {2 * MAX_COUNT_ERROR}"
        )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), {int(2 / min_support)})"
    return (
        df.select(group_col, "value", get_merge_group_key())
        .groupBy(group_col, "merge_group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .groupBy(group_col)
        .agg(F.sum("total").alias("total"), F.expr(f"{top_k_sql} AS leaders"))
        .selectExpr(group_col, "inline(leaders) AS (value, count)", "total")
        .filter(F.col("count") / F.col("total") >= min_support)
    )
