"""Skew-aware equi-joins for data dominated by a hot key, such as one author, viral tweet or word."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.sketches import estimate_frequent_values
from feedlens.workspace import estimate_size_in_bytes, materialize

_MIN_HOT_KEY_FRACTION = 0.0005
_SAMPLE_FRACTION = 0.05
# Salt buckets are hash-partitioned, so an even distribution needs several buckets per partition.
_SALT_BUCKETS_PER_PARTITION = 16

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize a column name or sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def with_shuffle_hash_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow ``lookup`` too large to broadcast, to avoid sorting the fact table."""
    return lookup if can_broadcast(lookup) else lookup.hint("shuffle_hash")


def find_hot_keys(df: DataFrame, keys: Keys) -> dict[int, int]:
    """Map the hash of each key that would overload a shuffle partition to its number of salt buckets.

    Returns at most ``2 / _MIN_HOT_KEY_FRACTION`` keys. Milder skew is left to adaptive query execution. Key
    frequencies come from a sample, which affects how a join is partitioned but never its result.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = df.select(
        F.lit(0).alias("all_rows"), F.xxhash64(*to_key_list(keys)).alias("value")
    )
    hot_keys = estimate_frequent_values(
        hashes.sample(_SAMPLE_FRACTION, seed=0),
        "all_rows",
        max(_MIN_HOT_KEY_FRACTION, 0.25 / partitions),
    )
    num_buckets = F.ceil(
        F.col("count") / F.col("total") * partitions * _SALT_BUCKETS_PER_PARTITION
    )
    return dict(hot_keys.select("value", num_buckets).collect())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Join by splitting each hot key's fact rows across salt buckets and replicating its lookup rows to each."""
    keys = to_key_list(keys)
    if not hot_keys:
        return facts.join(lookup, keys, how)
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = ", ".join(f"{key}L" for key in hot_keys)
    entries = ", ".join(f"{key}L, {n}L" for key, n in hot_keys.items())
    num_buckets = F.expr(f"if({key_hash} IN ({hashes}), map({entries})[{key_hash}], 1)")
    # The salt must be deterministic across task retries. The partition ID spreads out duplicate rows.
    salt_cols = [
        name for name, dtype in facts.dtypes if dtype == "bigint" and name not in keys
    ][:1]
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *salt_cols), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    how: str = "left",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join ``facts``, which may be skewed, to ``lookup``, which has one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Join key types must match on both sides.

    * A small lookup is broadcast.
    * If ``facts`` is small, the lookup is pre-filtered with a semi join, so it is scanned but not shuffled.
    * Otherwise, hot keys are detected in one pass over ``facts`` and salted.

    The last two strategies read ``facts`` twice. Set ``costly`` to materialize it and avoid recomputation.
    """
    keys = to_key_list(keys)
    if can_broadcast(lookup):
        return facts.join(lookup, keys, how)
    if costly:
        facts = materialize(facts)
    if can_broadcast(facts):
        return facts.join(
            lookup.join(facts.select(*keys), keys, "left_semi"), keys, how
        )
    return salted_join(facts, lookup, keys, how, find_hot_keys(facts, keys))


class RepeatedJoin:
    """Join a materialized fact table, such as a graph's edges, to a series of lookup tables.

    Hot keys are detected once and reused. Detection is skipped if the fact table is small enough to broadcast.
    """

    def __init__(self, facts: DataFrame, keys: Keys) -> None:
        self._facts = facts
        self._keys = keys
        self._hot = {} if can_broadcast(facts) else find_hot_keys(facts, keys)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the fact table to ``lookup``, which has one row per key."""
        return salted_join(self._facts, lookup, self._keys, how, self._hot)
