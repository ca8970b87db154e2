"""Weighted PageRank over the retweet graph."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.joins import RepeatedJoin, lookup_join
from feedlens.workspace import materialize, materialize_measuring, release

_CHECKPOINT_INTERVAL = 5
_BASE = None


def influence_scores(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank ``score`` and number of ``retweeters`` from ``weighted_edges``.

    Scores start uniform and propagate from retweeters to authors. Dangling nodes (users who retweet nobody)
    distribute their score evenly across all users.

    Each score is stored as a base shared by all users plus an inflow that only retweeted users have. The base
    is modelled as an extra node. This keeps edges from users who are never retweeted out of the loop, and
    reduces each iteration to one join and aggregation, with no total to collect between iterations.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, retweeter_id, weight, 0L, author_id, 0L, 1L) AS (user_id, given, received)"
    )
    users, metrics = materialize_measuring(
        endpoints.groupBy("user_id").agg(
            F.sum("given").alias("given"), F.sum("received").alias("retweeters")
        ),
        users=F.count("*"),
        without_edges=F.count_if(F.col("given") == 0),
    )
    uniform_share = 1 / max(metrics["users"], 1)
    transitions = _build_transitions(
        edges, users, damping, uniform_share, metrics["without_edges"]
    )
    transition_join = RepeatedJoin(materialize(transitions), ["is_base", "user_id"])

    rank_mass = _base_node(edges).withColumn("amount", F.lit(uniform_share))
    last_checkpoint = rank_mass
    for iteration in range(1, iterations + 1):
        rank_mass = (
            transition_join.join(rank_mass)
            .groupBy(
                F.col("to_base").alias("is_base"), F.col("to_user").alias("user_id")
            )
            .agg(F.expr("sum(amount * rate) AS amount"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            rank_mass = materialize(rank_mass)
            release(last_checkpoint)
            last_checkpoint = rank_mass

    score = rank_mass.filter("is_base").select("amount").scalar() + F.coalesce(
        "inflow", F.lit(0.0)
    )
    inflows = rank_mass.filter("NOT is_base").selectExpr("user_id", "amount AS inflow")
    return users.join(inflows, "user_id", "left").select(
        "user_id", score.alias("score"), "retweeters"
    )


def _base_node(edges: DataFrame) -> DataFrame:
    return edges.sparkSession.sql("SELECT true AS is_base, 0L AS user_id")


def _build_transitions(
    edges: DataFrame,
    users: DataFrame,
    damping: float,
    uniform_share: float,
    dangling_count: int,
) -> DataFrame:
    """Build the sparse transition matrix: the ``rate`` at which rank propagates between nodes in each iteration."""
    with_totals = lookup_join(
        edges.withColumnRenamed("retweeter_id", "user_id"), users, "user_id", "inner"
    )
    edge_shares = with_totals.withColumn(
        "share", damping * F.col("weight") / F.col("given")
    )
    author_shares = edge_shares.groupBy("author_id").agg(F.sum("share").alias("share"))
    user_to_base_rate = (
        F.when(F.col("given") == 0, 1.0).otherwise(1 - damping) * uniform_share
    )
    base_to_base_rate = F.lit(1 - damping + damping * dangling_count * uniform_share)
    transitions = [
        _select_transitions(
            edge_shares.filter("retweeters > 0"), "user_id", "author_id", F.col("share")
        ),
        _select_transitions(author_shares, _BASE, "author_id", F.col("share")),
        _select_transitions(
            users.filter("retweeters > 0"), "user_id", _BASE, user_to_base_rate
        ),
        _select_transitions(_base_node(edges), _BASE, _BASE, base_to_base_rate),
    ]
    return reduce(DataFrame.union, transitions)


def _select_transitions(
    df: DataFrame, source_col: str | None, target_col: str | None, rate: Column
) -> DataFrame:
    """Select one transition per row. Each endpoint is a user id column name, or ``_BASE`` for the base node."""

    def get_node_columns(col_name: str | None) -> list[Column]:
        return (
            [F.lit(True), F.lit(0)]
            if col_name is _BASE
            else [F.lit(False), F.col(col_name)]
        )

    return df.select(
        *get_node_columns(source_col), *get_node_columns(target_col), rate
    ).toDF("is_base", "user_id", "to_base", "to_user", "rate")
