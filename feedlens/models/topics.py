"""Topic modelling for short texts: a mixture of word distributions, fitted by expectation-maximisation.

Tweets are too short to mix topics as LDA assumes, so each text is assumed to have a single topic.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import remove_hashtags, words
from feedlens.models.corpus import Corpus, with_word_sets
from feedlens.operators.joins import lookup_join
from feedlens.operators.ordering import collect_in_rank_order, top_per_group
from feedlens.workspace import materialize, materialize_measuring, release

_SMOOTHING = 0.3


def assign_topics(
    tweets: DataFrame, topics: int = 12, *, iterations: int = 5, num_top_words: int = 5
) -> DataFrame:
    """Return each ``tweet_id`` with its zero-based ``topic`` and that topic's most representative ``topic_words``.

    All words except hashtags are used. A text with no such words is assigned a topic by its hash.
    """
    texts = with_word_sets(tweets, words(remove_hashtags("text")))
    texts = materialize(texts.select("tweet_id", "text_id", "words"))
    corpus = Corpus(texts)
    columns = [f"topic_{topic_id}" for topic_id in range(topics)]
    max_score_expr = f"array_max(array({', '.join(columns)}))"

    # Initialise by hashing words, not texts, to topics, so that topics differ from the start at any corpus size.
    model = corpus.vocabulary().selectExpr(
        "word",
        *(
            f"double(pmod(xxhash64(word), {topics}) = {topic_id}) AS {name}"
            for topic_id, name in enumerate(columns)
        ),
    )

    def compute_posteriors(scores: np.ndarray, _: np.ndarray) -> np.ndarray:
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)

    previous_counts = []
    for _ in range(iterations):
        counts, totals = materialize_measuring(
            corpus.through_texts(model, columns, compute_posteriors),
            **{
                name: F.expr(f"coalesce(sum({name} + {_SMOOTHING}D), 1)")
                for name in columns
            },
        )
        release(*previous_counts)
        previous_counts = [counts]
        log_prob_exprs = (
            f"ln(({name} + {_SMOOTHING}D) / {totals[name]!r}D) AS {name}"
            for name in columns
        )
        model = counts.selectExpr("word", *log_prob_exprs)

    best_topic_expr = f"int(array_position(array({', '.join(columns)}), {max_score_expr})) - 1 AS topic"
    assignments = materialize(
        corpus.sum_over_words(model, columns).selectExpr("text_id", best_topic_expr)
    )
    return (
        lookup_join(texts.select("tweet_id", "text_id"), assignments, "text_id")
        .selectExpr(
            "tweet_id", f"coalesce(topic, int(pmod(text_id, {topics}))) AS topic"
        )
        .join(
            F.broadcast(_get_top_topic_words(corpus, model, columns, num_top_words)),
            "topic",
            "left",
        )
        .selectExpr(
            "tweet_id", "topic", "coalesce(topic_words, array()) AS topic_words"
        )
    )


def _get_top_topic_words(
    corpus: Corpus, model: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return one row per topic, with the words that are frequent in that topic and rare in the others."""
    word_counts = corpus.through_texts(
        model, columns, lambda scores, _: np.eye(len(scores))[:, scores.argmax(axis=0)]
    )
    unpivot_expr = f"posexplode(array({', '.join(columns)})) AS (topic, count)"
    topic_counts = word_counts.selectExpr(
        "word", "texts AS overall", unpivot_expr
    ).filter("count > 0")
    top_words = top_per_group(
        topic_counts,
        "topic",
        [F.expr("count * pow(count / overall, 2)").desc(), "word"],
        limit,
    )
    return top_words.groupBy("topic").agg(
        collect_in_rank_order("word").alias("topic_words")
    )
