"""End-to-end tests that run the CLI commands in sequence, as a deployment would."""

from pathlib import Path

import pytest

from postpulse import cli
from postpulse.jobs.dashboard import read_snapshots
from postpulse.plans.catalog import QUERIES
from postpulse.sources.logs import FileLog, KafkaLog
from postpulse.sources.store import Store
from tests.support import at, feed_line, rows, make_status


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to a temporary directory containing a small sample feed."""
    posts = [
        make_status(1, at(1)),
        make_status(2, at(2), lang="ja"),
        make_status(3, at(days=1)),
        make_status(4, text="off topic"),
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1.jsonl").write_text(
        "\n".join(map(feed_line, [*posts, {"delete": {"status": {"id": 2}}}]))
    )
    return lambda command: cli.main(command.replace("@", str(tmp_path)).split(), spark)


def test_ingestion_dashboard_and_maintenance_commands_end_to_end(
    spark, tmp_path, run, capsys
):
    run("collect --feed @/feed --log @/log --progress @/collector")
    run("consume --log @/log --store @/store --namespace cli_steps --dashboard @/live")
    assert (
        read_snapshots(spark, str(tmp_path / "live")).filter("category = 'ja'").count()
        == 1
    )
    run("refresh --store @/store --output @/board --as-of 2024-01-02T00:00:30")
    assert "tweet_count_data" in capsys.readouterr().out

    run("chart --store @/store --output @/board")
    assert (
        spark.read.parquet(str(tmp_path / "board/charts"))
        .filter("chart = 'languages'")
        .count()
        == 2
    )

    run("compact --store @/store --tables tweets")
    run("repair --store @/store")
    run("withdraw --store @/store --feed @/feed")
    run("retire --store @/store --before 2024-01-02")
    assert rows(Store(spark, str(tmp_path / "store")).read("tweets"), "tweet_id") == [
        (3,)
    ]
    capsys.readouterr()
    run("leftovers --store @/store")
    assert {
        ".superseded/" in line for line in capsys.readouterr().out.splitlines()
    } == {True}
    run("republish --store @/store --log @/copy")
    assert rows(FileLog(spark, str(tmp_path / "copy")).read(), "msg_key") == [("3",)]


def test_streaming_reports_read_from_feed_and_log(run, capsys):
    run(
        "run-all --feed @/feed --store @/store --namespace cli_all --output @/work --keywords topic"
    )
    capsys.readouterr()
    run("follow-log category-totals --log @/work/log --output @/totals")
    assert "|platform_data|   Phone|" in capsys.readouterr().out
    run("follow-feed tweet-timeline --feed @/feed --output @/timeline")
    assert "|    3|      0|" in capsys.readouterr().out


def test_query_result_can_be_saved(spark, tmp_path, run, awkward_data):
    run(f"query language_share --data {awkward_data} --save @/pie")
    assert spark.read.parquet(str(tmp_path / "pie")).columns == [
        "language",
        "count",
        "percentage",
    ]


def test_every_query_is_listed_with_description_and_documented_in_readme(run, capsys):
    run("queries")
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(QUERIES)
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_maintenance_fails_on_missing_store(run):
    with pytest.raises(SystemExit, match="no store"):
        run("compact --store @/nowhere")


def test_kafka_url_is_parsed_into_servers_topic_and_options(spark):
    log = cli.open_target_log(
        spark, "kafka://broker.example:9092/posts?minPartitions=4"
    )
    assert log == KafkaLog(
        spark, "broker.example:9092", "posts", {"minPartitions": "4"}
    )
