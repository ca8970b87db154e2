"""Rank original tweets by relevance to a query (BM25) and by similarity to each other (TF-IDF cosine)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import has_words, words
from feedlens.operators.joins import with_shuffle_hash_hint, lookup_join
from feedlens.operators.ordering import top_per_group, get_top_n
from feedlens.operators.search import PAGE_SIZE, RESULT_LIMIT
from feedlens.operators.versions import current_tweets, originals
from feedlens.workspace import (
    materialize,
    materialize_with_count,
    materialize_measuring,
)

# Scores are rounded to this many decimals for comparison, so floating-point summation order cannot affect ranks.
_DECIMALS = 6
# Target number of tweets per task. For each tweet, a task holds a vector norm and one dot product per page entry.
_TWEETS_PER_TASK = 250_000


def explode_word_counts(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per distinct ``word`` with its ``count``, without a shuffle."""
    starts_sql = "filter(transform(words, (word, n) -> if(word <=> get(words, n - 1), -1, n)), n -> n >= 0)"
    word_count_sql = "named_struct('word', words[start], 'count', coalesce(get(starts, n + 1), size(words)) - start)"
    return (
        rows.withColumn("words", F.sort_array("words"))
        .withColumn("starts", F.expr(starts_sql))
        .selectExpr("*", f"inline(transform(starts, (start, n) -> {word_count_sql}))")
        .drop("words", "starts")
    )


def compute_bm25_term_score(
    term_freq: Column,
    holders: Column,
    length: Column,
    size: Column | int,
    mean_length: Column | float,
    k1: float = 1.2,
    b: float = 0.75,
) -> Column:
    """Compute one term's contribution to the BM25 score of a tweet of ``length`` words.

    ``holders`` is the term's document frequency and ``size`` is the number of tweets in the corpus.
    """
    idf = F.log(1 + (size - holders + 0.5) / (holders + 0.5))
    length_norm = k1 * (1 - b + b * length / mean_length)
    return idf * (k1 + 1) * term_freq / (term_freq + length_norm)


def get_score_order() -> list[Column | str]:
    """Return the sort order for scored tweets: rounded ``score`` descending, then ``tweet_id``."""
    return [F.round("score", _DECIMALS).desc(), "tweet_id"]


def rank_by_relevance(
    tweets: DataFrame,
    query: str,
    limit: int = RESULT_LIMIT,
    *,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the current original tweets with the highest BM25 scores for ``query``."""
    terms = (
        tweets.sparkSession.range(1)
        .select(F.sort_array(F.array_distinct(words(F.lit(query)))))
        .first()[0]
    )
    tf_cols = {
        f"uses_{n}": F.size("words") - F.size(F.array_remove("words", term))
        for n, term in enumerate(terms)
    }
    term_counts = (
        originals(current_tweets(tweets))
        .filter(has_words("text"))
        .select("tweet_id", "user_id", "text", words("text").alias("words"))
        .withColumns({"length": F.size("words"), **tf_cols})
    )
    # A single pass computes corpus-wide statistics and retains details only for the matching tweets.
    match = F.when(
        sum(map(F.col, tf_cols), F.lit(0)) > 0, F.struct("tweet_id", "user_id", "text")
    )
    corpus, stats = materialize_measuring(
        term_counts.select(match.alias("match"), "length", *tf_cols),
        size=F.count("*"),
        mean_length=F.coalesce(F.avg("length"), F.lit(1.0)),
        **{name: F.count_if(F.col(name) > 0) for name in tf_cols},
    )
    params = stats["size"], stats["mean_length"], k1, b
    scores = (
        compute_bm25_term_score(
            F.col(name), F.lit(stats[name]), F.col("length"), *params
        )
        for name in tf_cols
    )
    scored = corpus.filter("match IS NOT NULL").select(
        "match.*", sum(scores, F.lit(0.0)).alias("score")
    )
    return get_top_n(scored, get_score_order(), limit)


def find_similar_tweets(
    tweets: DataFrame, is_hit: Column, *, page_size: int = PAGE_SIZE, limit: int = 5
) -> DataFrame:
    """Find the most similar original tweets for each of the ``page_size`` most retweeted originals matching ``is_hit``.

    Term weights are repartitioned by tweet, with a bounded number of tweets per task, before being joined to the
    page's vectors. One pass computes every tweet's norm and dot products, so tweet pairs are never shuffled.
    """
    corpus, corpus_size = materialize_with_count(
        originals(current_tweets(tweets))
        .filter(has_words("text"))
        .select("tweet_id", "text", "retweet_count", is_hit.alias("is_hit"))
    )
    page = materialize(
        get_top_n(
            corpus.filter("is_hit"), [F.desc("retweet_count"), "tweet_id"], page_size
        )
    )
    ranks = range(1, page_size + 1)
    page_term_freqs = (
        page.select("rank", F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(*(F.expr(f"count_if(rank = {rank}) AS uses_{rank}") for rank in ranks))
    )
    term_freqs = materialize(
        explode_word_counts(corpus.select("tweet_id", words("text").alias("words")))
    )
    idf = term_freqs.groupBy("word").agg(
        F.log(corpus_size / F.count("*")).alias("rarity")
    )
    # Every broadcast below is bounded by the page size: the page's words, ids and related tweets.
    vocabulary, page_norms = materialize_measuring(
        idf.join(F.broadcast(page_term_freqs), "word", "left"),
        **{
            f"length_{rank}": F.expr(f"sqrt(sum(pow(uses_{rank} * rarity, 2)))")
            for rank in ranks
        },
    )
    idf_lookup = vocabulary.selectExpr(
        "word", "rarity", "if(uses_1 IS NULL, NULL, word) AS page_word"
    )
    num_partitions = max(
        corpus_size // _TWEETS_PER_TASK + 1,
        tweets.sparkSession.sparkContext.defaultParallelism,
    )
    dot_products = (
        lookup_join(term_freqs, with_shuffle_hash_hint(idf_lookup), "word", "inner")
        .drop("word")
        .repartition(num_partitions, "tweet_id")
        .join(
            F.broadcast(page_term_freqs.withColumnRenamed("word", "page_word")),
            "page_word",
            "left",
        )
        .groupBy(F.col("tweet_id").alias("related_id"))
        .agg(
            F.expr("sqrt(sum(pow(count * rarity, 2))) AS length"),
            *(
                F.expr(f"sum(count * uses_{rank} * rarity * rarity) AS dot_{rank}")
                for rank in ranks
            ),
        )
    )
    cosines_sql = ", ".join(
        f"{rank}, try_divide(dot_{rank}, length * {page_norms[f'length_{rank}'] or 0.0!r}D)"
        for rank in ranks
    )
    pairs = (
        dot_products.selectExpr(
            "related_id", f"stack({page_size}, {cosines_sql}) AS (rank, similarity)"
        )
        .join(F.broadcast(page.select("rank", "tweet_id")), "rank")
        .filter("similarity > 0 AND related_id <> tweet_id")
        .drop("rank")
    )
    top_pairs = top_per_group(
        pairs,
        "tweet_id",
        [F.round("similarity", _DECIMALS).desc(), "related_id"],
        limit,
    )
    texts = corpus.selectExpr("tweet_id AS related_id", "text AS related_text")
    related = texts.join(F.broadcast(top_pairs), "related_id")
    return related.select(
        "tweet_id", "rank", "related_id", "related_text", "similarity"
    )
