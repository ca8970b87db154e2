"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import (
    with_row_numbers,
    partition_by_range,
    top_per_group,
    with_preceding_max,
)
from feedlens.workspace import materialize, session_settings
from tests.builders import get_final_plan, make_df, rows, values

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(values(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed():
    rng = random.Random(0)
    return [
        (rng.choice((0, 0, rng.randrange(200))), rng.choice((None, *range(500))))
        for _ in range(3000)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, skewed, how):
    facts_df = make_df(spark, KEY_VALUE_SCHEMA, [*skewed, (None, 1), (None, 1)])
    lookup_df = make_df(
        spark,
        {"key": "bigint", "name": "string"},
        [(key, str(key)) for key in (None, 0, *range(100))],
    )
    assert rows(lookup_join(facts_df, lookup_df, "key", how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, at_scale, skewed):
    facts_df = make_df(spark, KEY_VALUE_SCHEMA, skewed)
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS other")
    assert get_max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.6
    assert (
        get_max_partition_fraction(lookup_join(facts_df, lookup_df, "key", "inner"))
        < 0.2
    )


def test_join_with_small_fact_table_does_not_shuffle_large_lookup(spark):
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS other")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        joined_df = lookup_join(
            make_df(spark, KEY_VALUE_SCHEMA, [(5, 1), (-1, 2)]),
            lookup_df,
            "key",
            costly=True,
        )
        assert rows(joined_df) == [(-1, 2, None), (5, 1, -5)]
        assert "LeftSemi, BuildRight" in get_final_plan(joined_df)


def test_row_numbers_are_consecutive_across_partitions(spark, at_scale, skewed):
    expected = []
    for key, group_size in Counter(key for key, _ in skewed).items():
        group_values = sorted(
            (value for row_key, value in skewed if row_key == key),
            key=lambda v: -1 if v is None else v,
        )
        expected += [
            (key, position, value, group_size)
            for position, value in enumerate(reversed(group_values), 1)
        ]
    numbered_df = with_row_numbers(
        make_df(spark, KEY_VALUE_SCHEMA, skewed), "key", [F.desc("value")]
    )
    assert rows(numbered_df, "key", "position", "value", "group_size") == sorted(
        expected
    )


def test_duplicate_rows_are_spread_across_partitions(spark, at_scale):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr("id * 0 AS value")
    assert (
        get_max_partition_fraction(partition_by_range(duplicates_df, ["value"])) <= 0.25
    )
    assert values(with_row_numbers(duplicates_df, [], ["value"]), "position") == list(
        range(1, 4001)
    )


def test_running_max_propagates_across_partitions(spark, at_scale):
    rng = random.Random(0)
    series = [i + rng.randrange(-200, 200) for i in range(500)]
    partitioned_df = materialize(
        partition_by_range(
            make_df(spark, KEY_VALUE_SCHEMA, list(enumerate(series))), ["key"]
        )
    )
    expected = [(i, max(series[:i], default=None)) for i in range(500)]
    assert (
        rows(
            with_preceding_max(partitioned_df, ["key"], "value", "best"), "key", "best"
        )
        == expected
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, skewed):
    assert "Partial" in get_final_plan(
        top_per_group(make_df(spark, KEY_VALUE_SCHEMA, skewed), "key", ["value"], 5)
    )


def test_top_per_group_is_consistent_for_large_and_small_limits(
    spark, at_scale, skewed
):
    facts_df = make_df(spark, KEY_VALUE_SCHEMA, skewed)
    large_limit_df = top_per_group(facts_df, "key", ["value"], 1500)
    assert rows(large_limit_df.filter("rank <= 5")) == rows(
        top_per_group(facts_df, "key", ["value"], 5)
    )
    assert max(values(large_limit_df, "rank")) == 1500
