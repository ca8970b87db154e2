"""Build candidate groups from LSH band buckets, such that every candidate pair falls within at least one group.

Aggregates on potentially skewed keys are materialized before being joined back, so that adaptive query execution can
split the skewed join partitions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common.arrays import group_indices, concat_ranges
from feedlens.workspace import materialize

#: Group id shared by all oversized buckets. It sorts before all other group ids, which are document ids.
OVERFLOW_GROUP_ID = -(1 << 63)

_GROUP_SCHEMA = "leader long, members array<long>, tokens array<long>"


def build_candidate_groups(buckets: DataFrame, max_bucket_size: int) -> DataFrame:
    """Assign each bucket's documents a group id (``circle``): the minimum ``doc_id``, or the overflow id if oversized."""
    group_id = F.when(F.count("*") > max_bucket_size, OVERFLOW_GROUP_ID).when(
        F.count("*") > 1, F.min("doc_id")
    )
    bucket_groups = materialize(
        buckets.groupBy("key").agg(group_id.alias("circle")).dropna()
    )
    return _drop_redundant_groups(buckets.join(bucket_groups, "key"))


def split_overflow_group(
    overflow: DataFrame, threshold: float, block_tokens: int
) -> DataFrame:
    """Split the overflow group into smaller candidate groups using exact prefix filtering.

    Two sets whose similarity reaches ``threshold`` must share a token among the rarest ``1 - threshold`` fraction of
    each. Texts that collide only because of shared boilerplate have no rare tokens in common, so they are separated.
    Tokens are counted and grouped per block first, so even a token found in every text is shuffled once per block.
    """
    parallelism = overflow.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, overflow.agg(F.sum("size")).first()[0] // block_tokens)
    blocks = overflow.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    ).repartition(n_blocks, "block")
    block_counts = (
        blocks.select("block", F.explode("tokens").alias("token"))
        .groupBy("block", "token")
        .count()
    )
    shared_tokens = materialize(
        block_counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("token"))
        ).filter("count > 1")
    )

    def group_by_rare_tokens(documents: pa.Table, counts: pa.Table) -> pa.Table:
        sizes = documents["size"].to_numpy()
        tokens = documents["tokens"].combine_chunks().flatten()
        frequencies = counts["count"].take(
            pc.index_in(tokens, value_set=counts["token"].combine_chunks())
        )
        doc_idx = group_indices(sizes)
        most_frequent_first = np.lexsort(
            (tokens, -frequencies.fill_null(1).to_numpy(), doc_idx)
        )
        prefix_idx = most_frequent_first[
            concat_ranges(1, sizes) / sizes[doc_idx] >= threshold
        ]
        postings = pa.table(
            {
                "doc_id": documents["doc_id"].take(doc_idx),
                "token": tokens,
                "count": frequencies,
            }
        )
        postings = postings.take(prefix_idx).drop_null()
        leaders = postings.group_by("token", use_threads=False).aggregate(
            [("doc_id", "min")]
        )
        groups = postings.join(leaders, "token", use_threads=False).group_by(
            "doc_id_min", use_threads=False
        )
        renames = {
            "doc_id_min": "leader",
            "doc_id_distinct": "members",
            "token_distinct": "tokens",
        }
        return groups.aggregate(
            [("doc_id", "distinct"), ("token", "distinct")]
        ).rename_columns(renames)

    cogrouped = blocks.groupBy("block").cogroup(shared_tokens.groupBy("block"))
    groups = materialize(cogrouped.applyInArrow(group_by_rare_tokens, _GROUP_SCHEMA))
    leader_tokens = groups.select("leader", F.explode("tokens").alias("token"))
    group_ids = leader_tokens.select(
        "leader", F.min("leader").over(Window.partitionBy("token")).alias("circle")
    ).distinct()
    return _drop_redundant_groups(
        groups.join(group_ids, "leader").select(
            "circle", F.explode("members").alias("doc_id")
        )
    )


def _drop_redundant_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups, and groups whose members all have the same other group as their lowest-id group."""
    doc_groups = members.groupBy("doc_id").agg(F.collect_set("circle").alias("circles"))
    members = materialize(
        doc_groups.selectExpr(
            "doc_id", "array_min(circles) AS home", "explode(circles) AS circle"
        )
    )
    is_needed = F.expr(
        "count(*) > 1 AND (min(home) < max(home) OR min(home) = circle) AS needed"
    )
    needed_groups = materialize(
        members.groupBy("circle").agg(is_needed).filter("needed")
    )
    return members.join(needed_groups, "circle", "left_semi").select("circle", "doc_id")
