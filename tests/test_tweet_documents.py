"""Tests for writing tweet documents. All tweet texts and users are synthetic."""

from feedlens.operators.indexes import to_tweet_documents
from feedlens.sources.documents import TweetDocuments
from tests.builders import (
    BIG_ID,
    get_final_plan,
    rows,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
)


def test_documents_are_written_compressed_without_intermediate_materialization(
    spark, at_scale, tmp_path
):
    tweets_df = make_tweets_df(
        spark, [tweet(BIG_ID + i, i % 2, f'#Flu "é"\n{i}') for i in range(500)]
    )
    documents_df = to_tweet_documents(
        tweets_df, make_users_df(spark, [make_user(1)])
    ).select(*TweetDocuments.fields)
    sizes = {}
    for name, options in {"default": {}, "plain": {"compression": "none"}}.items():
        collection = TweetDocuments(str(tmp_path / name), options=options)
        collection.write(documents_df)
        assert rows(collection.read(spark)) == rows(documents_df)
        sizes[name] = sum(
            file.stat().st_size for file in (tmp_path / name).glob("part-*")
        )
    assert sizes["default"] < sizes["plain"] / 4
    assert "FileScan" not in get_final_plan(documents_df)
