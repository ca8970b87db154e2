"""Predict whether an original tweet will be retweeted, using only features available at posting time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import extract_client_name, hashtags, mentions, urls
from feedlens.functions.times import HOUR, period_number
from feedlens.operators.joins import lookup_join
from feedlens.operators.versions import current_tweets, originals

MIN_POPULAR_RETWEETS = 3

_AUDIENCE_FEATURES = (
    "followers_count",
    "friends_count",
    "listed_count",
    "favourites_count",
    "statuses_count",
)
_NUMERIC_FEATURES = (
    *_AUDIENCE_FEATURES,
    "followers_unknown",
    "verified",
    "length",
    "hashtags",
    "mentions",
    "urls",
)
_CATEGORICAL_FEATURES = ("client", "lang", "hour")
_CATEGORY_SLOTS = 256
# Fixed L2 prior on each coefficient: it limits overfitting to rare categories and matters less with more examples.
_PRIOR_WEIGHT = 10


def label_originals(
    tweets: DataFrame, min_retweets: int = MIN_POPULAR_RETWEETS
) -> DataFrame:
    """Return current originals with a non-null retweet count, labelled ``popular`` if it reaches ``min_retweets``."""
    eligible_tweets = originals(current_tweets(tweets)).filter(
        "retweet_count IS NOT NULL"
    )
    return eligible_tweets.withColumn("popular", F.col("retweet_count") >= min_retweets)


def build_popularity_features(
    tweets: DataFrame, users: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``tweet_id``, ``created_at``, ``extra_cols`` and the features, which exclude tweet engagement counts."""
    tweet_fields = tweets.select(
        "tweet_id", "user_id", "created_at", "text", "source", "lang", *extra_cols
    )
    with_authors = lookup_join(
        tweet_fields,
        users.select("user_id", "verified", *_AUDIENCE_FEATURES),
        "user_id",
        costly=True,
    )
    features = with_authors.withColumns(
        {
            "followers_unknown": F.col("followers_count").isNull(),
            "length": F.length("text"),
            "hashtags": F.array_size(hashtags("text")),
            "mentions": F.array_size(mentions("text")),
            "urls": F.array_size(urls("text")),
            "client": extract_client_name("source"),
            "hour": F.pmod(period_number("created_at", HOUR), F.lit(24)).cast("string"),
        }
    )
    # Log-transform the counts because they are heavy-tailed. Nulls are treated as 0.
    numeric_exprs = (
        f"log1p(greatest(double({name}), 0)) AS {name}" for name in _NUMERIC_FEATURES
    )
    return features.selectExpr(
        "tweet_id", "created_at", *extra_cols, *numeric_exprs, *_CATEGORICAL_FEATURES
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="categories",
        numFeatures=_CATEGORY_SLOTS,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(features))


def train_popularity(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on features with a ``popular`` label and save it to ``path``, which must not exist."""
    # Add one dummy example per class, so that training succeeds even if a class is missing or the input is empty.
    zero_exprs = (f"0D AS {name}" for name in _NUMERIC_FEATURES)
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 0 AS popular", *zero_exprs
    )
    training_data = examples.unionByName(
        dummy_rows, allowMissingColumns=True
    ).withColumn("label", F.col("popular").cast("double"))
    estimator = LogisticRegression(
        regParam=_PRIOR_WEIGHT / training_data.count(),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    estimator.fit(_with_feature_vector(training_data)).save(path)


def score_popularity(features: DataFrame, path: str) -> DataFrame:
    """Add each tweet's ``probability`` of becoming popular, using the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        _with_feature_vector(features)
    )
    return scored.select(
        *features.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )
