import pytest

from feedlens import cli
from tests.builders import (
    make_search_request,
    make_requests_df,
    rows,
    make_status,
    write_lines,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_import_then_stream_then_search(spark, tmp_path, run):
    store_args = ("--store", tmp_path / "store")
    write_lines(
        tmp_path / "old" / "1.jsonl",
        [make_status(1, text="flu season", retweet_count=3)],
    )
    write_lines(
        tmp_path / "live" / "1.jsonl",
        [
            make_status(1, text="flu season"),
            make_status(2, 2, "RT flu", of=make_status(1)),
        ],
    )
    run("import", tmp_path / "old", *store_args, "--journal", tmp_path / "journal")
    run(
        "stream",
        tmp_path / "live",
        *store_args,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    run("search", *store_args, "--keyword", "flu", "--output", tmp_path / "hits")
    hits_df = spark.read.parquet(str(tmp_path / "hits"))
    assert rows(hits_df, "rank", "tweet_id", "stored_retweets") == [
        (1, 1, 1),
        (2, 2, 0),
    ]

    make_requests_df(spark, [make_search_request(7, "season")]).write.parquet(
        str(tmp_path / "requests")
    )
    run(
        "requests",
        tmp_path / "requests",
        *store_args,
        "--saved",
        tmp_path / "saved",
        "--output",
        tmp_path / "answers",
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "answers")), "request_id", "tweet_id"
    ) == [(7, 1)]


def test_lookup_commands_return_matches_after_indexing(spark, tmp_path, run):
    def run_and_collect(columns, *args):
        output_path = tmp_path / f"result{len(list(tmp_path.iterdir()))}"
        run(*args, *store_args, "--output", output_path)
        return rows(spark.read.parquet(str(output_path)), *columns.split())

    store_args = "--store", tmp_path / "store", "--by-day", "--user-format", "json"
    index_args, original = ("--indexes", tmp_path / "indexes"), make_status(
        1, text="#Flu season"
    )
    lines = [original, make_status(2, 2, "flu flu", author={"name": "Bo Berg"})]
    write_lines(
        tmp_path / "feed.jsonl",
        lines
        + [make_status(n, 3, "RT", seconds=n, of=original) for n in range(10, 17)],
    )
    run("import", tmp_path / "feed.jsonl", *store_args)
    run("index", *store_args, *index_args)
    assert run_and_collect("tweet_id", "find", "SEASON flu", *index_args) == [(1,)]
    assert run_and_collect(
        "tweet_id name", "find", "#flu", "--by", "entities", *index_args
    ) == [(1, "Ann")]
    assert run_and_collect(
        "rank tweet_id",
        "find",
        "flu",
        "--by",
        "relevance",
        "--author",
        "ber b",
        *index_args,
    ) == [(1, 2)]
    assert run_and_collect(
        "list_size retweets.tweet_id", "retweets", 1, "--page", 2, *index_args
    ) == [(7, [11, 10])]
    assert run_and_collect("posts.text", "posts", 2) == [(["flu flu"],)]


def test_lists_and_runs_built_in_queries(small_data, run, capsys):
    run("list")
    assert "top_users: The top ten users" in capsys.readouterr().out
    run("run", "top_users", small_data)
    assert "followers_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options, message", [(("--start", "yesterday"), "real time"), ((), "no tweets")]
)
def test_invalid_search_exits_with_error_message(
    tmp_path, run, capsys, options, message
):
    with pytest.raises(SystemExit):
        run("search", "--store", tmp_path / "mistyped", *options)
    assert message in capsys.readouterr().err
