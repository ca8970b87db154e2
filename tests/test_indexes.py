import itertools
import random
from collections import Counter
from datetime import date

from feedlens.jobs.indexed_search import WordSearch
from feedlens.jobs.indexing import (
    EntityIndex,
    HashtagAuthors,
    NameIndex,
    TweetsByDay,
    WordIndex,
)
from feedlens.operators.hashtags import get_cooccurring_hashtags
from feedlens.operators.indexes import build_posting_blocks
from feedlens.operators.pruning import build_term_filter
from feedlens.operators.search import SearchSpec
from tests.builders import (
    at,
    get_final_plan,
    make_search_request,
    make_requests_df,
    rows,
    count_scanned_rows,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
    values,
)

SECONDS_PER_DAY = 86400
SATURDAY = date(2020, 4, 25)
SUNDAY = date(2020, 4, 26)


def test_entity_index_add_is_idempotent(spark, tmp_path):
    index = EntityIndex(spark, str(tmp_path))
    index.build(make_tweets_df(spark, [tweet(1, text="#Flu #fluent")]))
    for _ in range(2):
        index.add(
            make_tweets_df(
                spark, [tweet(1, text="#flu"), tweet(2, text="#FLU x#no", seconds=5)]
            )
        )
    assert rows(index.summary().drop("kind")) == [
        ("flu", 2, 1, at(0), at(5)),
        ("fluent", 1, 0, at(0), at(0)),
    ]
    assert values(index.lookup("hashtag", "#Flu"), "tweet_id") == [1, 2]
    assert "EqualTo(value,flu)" in get_final_plan(index.lookup("hashtag", "flu"))


def test_posting_blocks_are_full_and_sorted_across_partitions(spark, at_scale):
    tweets_df = make_tweets_df(
        spark, [tweet(tweet_id, text="Go go") for tweet_id in range(250, 0, -1)]
    )
    assert rows(build_posting_blocks(tweets_df, block_size=100)) == [
        ("go", SATURDAY, 1, 200, list(range(1, 101))),
        ("go", SATURDAY, 2, 200, list(range(101, 201))),
        ("go", SATURDAY, 3, 100, list(range(201, 251))),
    ]


def test_word_and_name_index_lookups(spark, tmp_path):
    word_index = WordIndex(spark, str(tmp_path / "words"))
    name_index = NameIndex(spark, str(tmp_path / "names"))
    word_index.build(
        make_tweets_df(
            spark,
            [
                tweet(1, text="Flu"),
                tweet(2, text="#flu", seconds=SECONDS_PER_DAY),
                tweet(3, seconds=SECONDS_PER_DAY),
            ],
        )
    )
    name_index.build(
        make_users_df(
            spark,
            [
                make_user(1, "Ann Berg"),
                make_user(2, "Bert", followers_count=9),
                make_user(3, "Bér"),
            ],
        )
    )
    assert values(word_index.lookup("FLU", SUNDAY, SUNDAY), "tweet_id") == [2]
    assert rows(name_index.lookup("BER")) == [("ber", 2, [2, 1])]


def test_read_period_prunes_date_partitions(spark, tmp_path):
    tweets_by_day = TweetsByDay(spark, str(tmp_path))
    for _ in range(2):
        tweets_by_day.build(
            make_tweets_df(
                spark, [tweet(i, seconds=i * SECONDS_PER_DAY) for i in range(3)]
            )
        )
    assert tweets_by_day.table.read().count() == 3
    # Deliberately corrupt the other partitions so the read fails unless they are pruned.
    for partition_file in tmp_path.glob("created_date=2020-04-2[57]/*.parquet"):
        partition_file.write_bytes(b"not parquet")
    period_df = tweets_by_day.read_period(
        SearchSpec("2020-04-26 00:00:00", "2020-04-26 23:59:59")
    )
    assert rows(period_df, "tweet_id", "created_date") == [(1, SUNDAY)]


def test_hashtag_sketches_count_distinct_authors_across_days(spark, tmp_path):
    sketches = HashtagAuthors(spark, str(tmp_path))
    occurrences = [
        (1, 0),
        (1, SECONDS_PER_DAY),
        (2, SECONDS_PER_DAY),
        (3, 2 * SECONDS_PER_DAY),
    ]
    sketches.build(
        make_tweets_df(
            spark,
            [tweet(1, user_id, "#flu", seconds) for user_id, seconds in occurrences],
        )
    )
    assert rows(sketches.between(SATURDAY, SUNDAY)) == [("flu", 2)]


def test_cooccurrence_is_exact_for_tweets_with_many_hashtags(spark):
    rng = random.Random(0)
    tag_sets = [
        rng.sample([f"t{n}" for n in range(120)], rng.choice((1, 2, 3, 4, 4, 4, 9, 30)))
        for _ in range(50)
    ]
    tag_sets += tag_sets[:15]
    pair_counts = Counter(
        pair for tags in tag_sets for pair in itertools.permutations(tags, 2)
    )
    expected = []
    for tag, tag_count in Counter(itertools.chain(*tag_sets)).items():
        top_related = sorted(
            (-count, related_tag)
            for (source_tag, related_tag), count in pair_counts.items()
            if source_tag == tag
        )[:5]
        expected += [
            (tag, rank, related_tag, -neg_count, -neg_count / tag_count)
            for rank, (neg_count, related_tag) in enumerate(top_related, 1)
        ]
    tweets_df = make_tweets_df(
        spark,
        [
            tweet(tweet_id, text="#" + " #".join(tags))
            for tweet_id, tags in enumerate(tag_sets)
        ],
    )
    assert rows(get_cooccurring_hashtags(tweets_df, crowded_above=4)) == sorted(
        expected
    )


def test_cooccurrence_avoids_pair_explosion_for_near_duplicates_with_many_hashtags(
    spark,
):
    shared_tags = " ".join(f"#t{i:04}" for i in range(3000))
    tweets_df = make_tweets_df(
        spark,
        [
            tweet(tweet_id, text=f"{shared_tags} #own{tweet_id}")
            for tweet_id in range(30)
        ],
    )
    result_df = get_cooccurring_hashtags(tweets_df, limit=2).filter(
        "hashtag IN ('t0001', 'own7')"
    )
    assert rows(result_df, "hashtag", "related", "together") == [
        ("own7", "t0000", 1),
        ("own7", "t0001", 1),
        ("t0001", "t0000", 30),
        ("t0001", "t0002", 30),
    ]


def test_word_search_prunes_index_and_tweet_scans(spark, tmp_path):
    tweets_df = make_tweets_df(
        spark, [tweet(tweet_id, text=f"Flu w{tweet_id}") for tweet_id in range(9000)]
    )
    WordSearch(spark, str(tmp_path)).build(tweets_df)
    word_search = WordSearch(spark, str(tmp_path))
    hits_df = word_search.search(
        make_requests_df(
            spark,
            [
                make_search_request(1, "#W4321, flu!"),
                make_search_request(2, "fl"),
                make_search_request(3, "%"),
            ],
        )
    )
    assert rows(hits_df, "request_id", "tweet_id") == [(1, 4321)]
    assert "GreaterThanOrEqual(tweet_id,4321)" in get_final_plan(hits_df)
    assert (
        count_scanned_rows(
            word_search.index.table.read().filter(
                build_term_filter(spark.sql("SELECT 'w7' AS word"), "word")
            )
        )
        <= 2048
    )
