"""Bounded-size predicates for data skipping on sorted tables, pruning rows that a later join would discard.

Each predicate matches a superset of the join keys, so it reduces the scan without changing the join result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_TERMS = 128
_STEPS_PER_DOUBLING = 64


def build_key_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter on a bigint or timestamp column from a bounded number of ranges covering its values in ``df``.

    Ranges are split at the widest gaps, so an old outlier gets its own range instead of widening the whole scan.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    keys = df.select(
        (F.unix_micros(column) if is_timestamp else F.col(column)).alias("key")
    ).dropna()
    distance_from_max = keys.agg(F.max("key").cast("double")).scalar() - F.col("key")
    bucketed = keys.withColumn(
        "step", F.floor(_STEPS_PER_DOUBLING * F.log2(distance_from_max + 1))
    )
    bounds = sorted(
        row[1:]
        for row in bucketed.groupBy("step").agg(F.min("key"), F.max("key")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    splits = (
        [0, *sorted(indices_by_gap[: _MAX_TERMS - 1]), len(bounds)] if bounds else []
    )
    to_literal = ("timestamp_micros({}L)" if is_timestamp else "{}L").format
    ranges = [
        (to_literal(bounds[start][0]), to_literal(bounds[end - 1][1]))
        for start, end in zip(splits, splits[1:])
    ]
    return _any_of(
        [
            F.expr(f"`{column}` >= {low} AND `{column}` <= {high}")
            for low, high in ranges
        ]
    )


def build_term_filter(
    df: DataFrame, column: str, *, as_prefixes: bool = False
) -> Column:
    """Build an equality or prefix filter from a string column's values in ``df``; always true if there are too many."""
    terms = [
        row[0] for row in df.select(column).distinct().limit(_MAX_TERMS + 1).collect()
    ]
    if len(terms) > _MAX_TERMS:
        return F.lit(True)
    return _any_of(
        [
            F.col(column).startswith(term) if as_prefixes else F.col(column) == term
            for term in terms
        ]
    )


def _any_of(predicates: Sequence[Column]) -> Column:
    if len(predicates) <= 1:
        return predicates[0] if predicates else F.lit(False)
    return _any_of(predicates[: len(predicates) // 2]) | _any_of(
        predicates[len(predicates) // 2 :]
    )
