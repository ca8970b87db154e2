import gzip
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedlens.sources.database import DatabaseTable, create_embedded_database_url
from feedlens.sources.documents import JsonUserTable, UserDocuments
from feedlens.sources.feed import Feed, replay_feed
from feedlens.sources.tables import KeyedTable, Table
from feedlens.workspace import (
    materialize,
    release,
    scratch_scope,
    session_settings,
    get_checkpoint_dir,
)
from tests.builders import (
    BIG_ID,
    at,
    get_final_plan,
    make_df,
    make_feed_lines_df,
    rows,
    tweet,
    make_tweets_df,
    make_user,
    make_users_df,
    values,
)

SCHEMA = {"key": "bigint", "name": "string", "seen": "bigint"}


def entries(spark, *records):
    return make_df(spark, SCHEMA, records)


def test_named_loads_are_idempotent_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name]"), SCHEMA)
    assert rows(table.read()) == []
    table.append(entries(spark, (1, "a", 1)), "first")
    snapshot_df = table.read()
    version = table.version()
    table.append(entries(spark, (1, "a", 1)), "first")
    assert table.version() == version
    table.append(entries(spark, (2, "b", 1)))
    assert values(table.read(), "key") == [1, 2]
    table.replace(table.read().filter("key = 2"))
    assert (
        values(table.read(), "key"),
        values(snapshot_df, "key"),
        len(table.superseded()),
    ) == ([2], [1], 2)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(entries(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn("name", F.raise_error("made-up failure")), "second"
        )
    assert rows(table.read()) == [(1, "a", 1)]
    assert not table.has_load("second")
    table.replace(entries(spark, (2, "b", 1)), "second")
    table.append(entries(spark, (3, "c", 1)))
    assert values(table.read(), "key") == [2, 3]


def test_table_supports_existing_parquet_directory(spark, tmp_path):
    entries(spark, (1, "a", 1)).drop("seen").write.parquet(str(tmp_path / "plain"))
    table = Table(spark, str(tmp_path / "plain"), SCHEMA)
    table.append(entries(spark, (2, "b", 1)))
    assert rows(table.read()) == [(1, "a", None), (2, "b", 1)]


def test_upserts_replace_whole_rows_and_survive_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path / "keyed"),
        SCHEMA,
        ["key"],
        combine={"seen": F.sum("seen")},
        merge_every=2,
    )
    append_table = Table(spark, str(tmp_path / "plain"), SCHEMA, merge_every=2)
    expected, appended_keys = {}, []
    for i, name in enumerate(["a", "b", None, "d", "e", None, "g"]):
        key = i % 3
        expected[key] = (key, name, expected.get(key, (key, None, 0))[2] + 1)
        appended_keys.append(key)
        keyed_table.upsert(entries(spark, (key, name, 1)))
        append_table.append(entries(spark, (key, name, 1)))
        assert rows(keyed_table.read()) == sorted(expected.values())
    assert values(append_table.read(), "key") == sorted(appended_keys)
    assert len(append_table.superseded()) == 4


def test_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="load's name"):
        Table(spark, str(tmp_path), SCHEMA).append(entries(spark), "../elsewhere")


def test_feed_preserves_line_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "a.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[2000:]).encode())
    )
    (tmp_path / "a.jsonl").write_bytes("\r\n".join(lines[:2000]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = Feed(str(tmp_path)).read(spark)
        assert lines_df.rdd.getNumPartitions() > 5
        assert [row.raw_line for row in lines_df.orderBy("arrival").collect()] == lines


def test_stamped_replay_preserves_line_content_and_order(spark, tmp_path):
    archive_df = make_feed_lines_df(
        spark, ["", " ", "a\rb", "\ufeffx", '"quoted"', *map(str, range(40))]
    )
    feed = Feed(str(tmp_path / "feed"), stamped=True)
    ids_after_each_batch = [
        values(feed.read(spark), "line_id") for _ in replay_feed(archive_df, feed, 3)
    ]
    assert [ids == list(range(1, len(ids) + 1)) for ids in ids_after_each_batch] == [
        True
    ] * 3
    assert rows(feed.read(spark).drop("arrival")) == rows(archive_df)


def test_stamped_feed_rejects_unstamped_lines(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text('{"id": 1}\n')
    with pytest.raises(Exception, match="stamped feed needs"):
        Feed(str(tmp_path), stamped=True).read(spark).collect()


def test_database_round_trip_preserves_values(spark):
    first_batch = [
        tweet(BIG_ID, text="trailing  "),
        tweet(-(2**63), text="", seconds=0.000123),
        tweet(1),
        tweet(1),
    ]
    second_batch = [
        tweet(2, text="😷\n" * 20_000, lang=None, retweet_count=None),
        tweet(None, text=None, created_at=None),
    ]
    table = DatabaseTable(spark, create_embedded_database_url(spark), connections=3)
    table.append(make_tweets_df(spark, first_batch), "first")
    table.append(make_tweets_df(spark, first_batch), "first")
    table.append(make_tweets_df(spark, second_batch))
    assert rows(table.read()) == rows(make_tweets_df(spark, first_batch + second_batch))
    assert values(table.read().filter("text = 'hello'"), "tweet_id") == [1, 1]


def test_database_preserves_timestamps_across_dst_transitions(spark):
    window_starts = [
        datetime(2020, month, day, tzinfo=timezone.utc)
        for month, day in ((3, 7), (4, 4), (10, 3), (10, 31))
    ]
    timestamps = [
        start + timedelta(minutes=20 * step)
        for start in window_starts
        for step in range(144)
    ]
    table = DatabaseTable(spark, create_embedded_database_url(spark))
    table.append(
        make_tweets_df(
            spark, [tweet(1, created_at=timestamp) for timestamp in timestamps]
        )
    )
    assert values(table.read(), "created_at") == timestamps


def test_failed_database_load_appends_no_rows(spark):
    table = DatabaseTable(spark, create_embedded_database_url(spark))
    table.append(make_tweets_df(spark, [tweet(1)]))
    valid_df = materialize(make_tweets_df(spark, [tweet(2), tweet(3)]))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            valid_df.withColumn(
                "text", F.expr("if(tweet_id = 3, raise_error('made-up failure'), text)")
            )
        )
    assert values(table.read(), "tweet_id") == [1]


def test_duplicates_from_task_retries_are_not_committed(spark, monkeypatch):
    table = DatabaseTable(spark, create_embedded_database_url(spark))
    original_staged = table._staged
    duplicate_counts = iter([1, 0])
    monkeypatch.setattr(
        table,
        "_staged",
        lambda df: original_staged(df.union(df.limit(next(duplicate_counts)))),
    )
    table.append(make_tweets_df(spark, [tweet(1), tweet(2)]))
    assert values(table.read(), "tweet_id") == [1, 2]
    assert next(duplicate_counts, None) is None


def test_document_round_trip_preserves_types_nulls_and_microseconds(spark, tmp_path):
    users = [
        make_user(BIG_ID, 'a "b"\n😷', location="", created_at=at(0.000123)),
        make_user(2, "null", location=None),
    ]
    users = [row | {"verified": None} for row in users]
    collection = UserDocuments(str(tmp_path / "users"))
    collection.write(make_users_df(spark, users))
    (tmp_path / "users" / "more.json").write_text(
        json.dumps({"_id": {"oid": "x"}, "user_id": 3})
    )
    expected_df = make_users_df(spark, [*users, {"user_id": 3}])
    assert collection.read(spark).dtypes == expected_df.dtypes
    assert rows(collection.read(spark)) == rows(expected_df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_cleanup_removes_only_released_and_scoped_scratch_tables(spark, tmp_path):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    spark.range(1).write.parquet(str(tmp_path / "given"))
    with scratch_scope(spark) as materialize_retained:
        tables = [spark.read.parquet(str(tmp_path / "given"))]
        tables += [
            materialize_fn(spark.range(1))
            for materialize_fn in (materialize, materialize, materialize_retained)
        ]
        table_dirs = list(map(get_table_dir, tables))
        release(*tables[:2])
        assert [table_dir.exists() for table_dir in table_dirs] == [
            True,
            False,
            True,
            True,
        ]
    assert [table_dir.exists() for table_dir in table_dirs] == [
        True,
        False,
        False,
        True,
    ]


def test_read_after_small_upsert_does_not_shuffle_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(entries(spark, (1, "a", 1), (2, "b", 1), (None, "c", 1)))
    keyed_table.upsert(entries(spark, (2, None, 1), (None, "d", 1)))
    assert rows(keyed_table.read(["key", "name"])) == [(None, "d"), (1, "a"), (2, None)]
    assert "hashpartitioning" not in get_final_plan(keyed_table.read())


def test_database_read_filters_by_time_range(spark):
    table = DatabaseTable(spark, create_embedded_database_url(spark))
    assert rows(table.read()) == []
    table.append(make_tweets_df(spark, [tweet(i, seconds=i) for i in range(40)]))
    assert values(table.read((at(10), at(29))), "tweet_id") == list(range(10, 30))


def test_document_upsert_preserves_extra_fields(spark, tmp_path):
    extra_fields = {
        "_id": {"oid": "x"},
        "tags": [1.5, None],
        "big": BIG_ID,
        "nothing": None,
    }
    existing_documents = [
        extra_fields | {"user_id": 1, "name": "old"},
        {"user_id": 2, "note": "untouched"},
    ]
    (tmp_path / "users.json").write_text("\n".join(map(json.dumps, existing_documents)))
    collection = JsonUserTable(spark, str(tmp_path))
    profiles = [make_user(1, None), make_user(3)]
    for _ in range(2):
        collection.upsert(make_users_df(spark, profiles))
    documents_by_id = {
        document["user_id"]: document
        for document in map(json.loads, values(collection.documents(), "value"))
    }
    assert {
        name: documents_by_id[1][name] for name in extra_fields
    } == extra_fields and documents_by_id[2] == existing_documents[1]
    assert rows(collection.read()) == rows(
        make_users_df(spark, [*profiles, {"user_id": 2}])
    )
