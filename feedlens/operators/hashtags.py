"""Hashtag trends and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import hashtags
from feedlens.functions.times import utc_day
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import top_per_group
from feedlens.operators.versions import current_tweets, originals
from feedlens.workspace import materialize, materialize_measuring

# A standard-length tweet cannot contain more hashtags than this.
_LARGE_TAG_SET_THRESHOLD = 100


def explode_daily_hashtags(tweets: DataFrame) -> DataFrame:
    """Explode each input row into one row per distinct ``hashtag``, with ``day`` and ``user_id``."""
    tagged = tweets.filter(F.col("text").contains("#"))
    return tagged.select(
        F.explode(hashtags("text")).alias("hashtag"),
        utc_day("created_at").alias("day"),
        "user_id",
    )


def get_trending_hashtags(tweets: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags by increase in distinct authors over the previous calendar day."""
    daily = (
        explode_daily_hashtags(tweets)
        .groupBy("hashtag", "day")
        .agg(F.count_distinct("user_id").alias("authors"))
    )
    previous_day_window = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    trending = (
        daily.withColumn(
            "previous_authors",
            F.coalesce(F.max("authors").over(previous_day_window), F.lit(0)),
        )
        .withColumn("rise", F.col("authors") - F.col("previous_authors"))
        .filter("rise > 0")
    )
    top = top_per_group(trending, "day", [F.desc("rise"), "hashtag"], limit)
    return top.select("day", "rank", "hashtag", "authors", "previous_authors", "rise")


def get_cooccurring_hashtags(
    tweets: DataFrame, limit: int = 5, *, crowded_above: int = _LARGE_TAG_SET_THRESHOLD
) -> DataFrame:
    """Return each hashtag's top co-occurring tags in current originals, with their ``together`` count and ``share``.

    Identical tag sets are first aggregated into one weighted row. Sets of up to ``crowded_above`` tags are exploded
    into pairs directly; larger sets are counted by :func:`_count_pairs_with_large_sets`, which is also exact.
    """
    tag_sets, stats = materialize_measuring(
        originals(current_tweets(tweets))
        .filter(F.col("text").contains("#"))
        .groupBy(F.sort_array(hashtags("text")).alias("tags"))
        .agg(F.count("*").alias("weight")),
        crowded=F.count_if(F.size("tags") > crowded_above),
    )
    pairs = (
        tag_sets.filter(F.size("tags") <= crowded_above)
        .select(F.explode("tags").alias("hashtag"), "tags", "weight")
        .select("hashtag", F.explode("tags").alias("related"), "weight")
    )
    if stats["crowded"]:
        counts = _count_pairs_with_large_sets(
            pairs, tag_sets.filter(F.size("tags") > crowded_above), limit
        )
    else:
        counts = _count_pairs(pairs)
    top = top_per_group(counts, "hashtag", [F.desc("together"), "related"], limit)
    exploded = tag_sets.select(F.explode("tags").alias("hashtag"), "weight")
    totals = exploded.groupBy("hashtag").agg(F.sum("weight").alias("uses"))
    return top.join(totals, "hashtag").selectExpr(
        "hashtag", "rank", "related", "together", "together / uses AS share"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("hashtag <> related")
        .groupBy("hashtag", "related")
        .agg(F.sum("weight").alias("together"))
    )


def _count_pairs_with_large_sets(
    pairs: DataFrame, large_sets: DataFrame, limit: int
) -> DataFrame:
    """Count co-occurrences for ``pairs`` and for the pairs in ``large_sets`` that could rank in the top ``limit``.

    Tags that belong to exactly the same large sets have identical counts within those sets, so they are grouped
    and the groups are paired instead. Ties are broken by name, so only the first few tags of each group can
    qualify based on the large sets alone.
    """
    members = materialize(
        large_sets.selectExpr(
            "xxhash64(tags) AS tag_set", "weight", "explode(tags) AS hashtag"
        )
    )
    groups = materialize(
        members.groupBy("hashtag").agg(F.bit_xor("tag_set").alias("group"))
    )
    related_tags = groups.selectExpr("hashtag AS related", "group AS related_group")
    sets = materialize(
        lookup_join(members, groups, "hashtag", "inner")
        .select("tag_set", "weight", "group")
        .distinct()
    )
    overlaps = lookup_join(
        sets, sets.selectExpr("tag_set", "group AS related_group"), "tag_set", "inner"
    )
    overlaps = materialize(
        overlaps.groupBy("group", "related_group").agg(F.sum("weight").alias("weight"))
    )

    # Keep one extra candidate because self-pairs are filtered out later.
    first_by_name = top_per_group(
        related_tags, "related_group", ["related"], limit + 1
    ).drop("rank")
    tag_overlaps = overlaps.join(first_by_name, "related_group")
    top_related = materialize(
        top_per_group(tag_overlaps, "group", [F.desc("weight"), "related"], limit + 1)
    )
    candidates = lookup_join(groups, top_related, "group", "inner").selectExpr(
        "hashtag", "related", "0 AS weight"
    )
    return (
        lookup_join(
            _count_pairs(pairs.unionByName(candidates)), groups, "hashtag", costly=True
        )
        .transform(lookup_join, related_tags, "related", costly=True)
        .transform(lookup_join, overlaps, ["group", "related_group"], costly=True)
        .selectExpr("hashtag", "related", "together + coalesce(weight, 0) AS together")
    )
