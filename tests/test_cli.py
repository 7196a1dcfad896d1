"""Tests that every job can be run from the CLI."""

import json

import pytest

from reelkin.cli import main
from reelkin.sources.tables import table_path
from tests.odd_tables import MOVIES


@pytest.fixture
def run(spark, capsys):
    def invoke(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command.split(), *flags])
        return capsys.readouterr().out

    return invoke


def test_content_commands_share_a_store(run, odd, tmp_path):
    catalog = odd.path("video_crawls")
    common_options = {"catalog": catalog, "store": tmp_path / "store"}
    assert "2024-01-30" in run("replay", **common_options)
    assert "Videos added" in run(
        "similar-videos", outbox=tmp_path / "out", parallelism=2, **common_options
    )
    run("fit-tags", catalog=catalog, tag_model=tmp_path / "tags", parallelism=2)
    assert "published" in run(
        "similar-videos-from-tags", tag_model=tmp_path / "tags", **common_options
    )
    assert "unchanged" in run("refresh-fields", **common_options)
    assert (
        run("prune", **common_options) == f"{odd.catalog().count()} documents remain\n"
    )
    assert "rebuilt" in run(
        "repair-lists", store=common_options["store"], tag_model=tmp_path / "tags"
    )
    index_options = {"format": "json", "resource": tmp_path / "index", "writers": 1}
    assert f"holds {odd.catalog().count()}\n" in run(
        "send", store=common_options["store"], **index_options
    )
    daily_options = {
        "catalog": catalog,
        "saved_tags": tmp_path / "tags",
        "outbox": tmp_path / "out",
    }
    assert "Videos added: 0" in run(
        "similar-videos-to-index", **daily_options, **index_options
    )


def test_maintenance_commands_write_output_tables(run, odd, tmp_path):
    catalog = odd.path("video_crawls")
    assert "versions" in run("history", catalog=catalog, history=tmp_path / "history")
    assert "respelled" in run("merge-tags", catalog=catalog, output=tmp_path)
    run("query clean_catalog", data=odd.root, output_dir=tmp_path / "cleaned")
    assert (tmp_path / "spellings").is_dir() and (tmp_path / "cleaned/catalog").is_dir()


def test_id_only_lists_are_published_over_imported_documents(run, small_dir, tmp_path):
    def get_path(table_name):
        return table_path(small_dir, table_name)

    assert "published" in run(
        "import-documents", documents=get_path("index_docs"), store=tmp_path
    )
    inputs = {"catalog": get_path("video_crawls"), "vectors": get_path("item_vectors")}
    assert "published" in run("similar-video-ids", store=tmp_path, **inputs)
    assert len(list((tmp_path / "versions").glob("0*.json"))) == 2


def test_digest_accepts_day_and_message_options(run, odd, tmp_path):
    message_options = {"heading": "Top:", "link_prefix": "https://example.org/"}
    catalog = odd.path("video_crawls")
    stdout = run(
        "digest", catalog=catalog, outbox=tmp_path, day="2024-01-30", **message_options
    )
    heading, *links = [message["text"] for message in json.loads(stdout)["messages"]]
    assert heading == "Top:" and len(links) == 3
    assert all(" https://example.org/" in link for link in links)
    assert [file.read_text() for file in tmp_path.glob("2*.json")] == [stdout[:-1]]


def test_streams_and_queries_run_by_name(run, odd, tmp_path):
    assert "mean_error" in run(
        "stream prediction-error", data=odd.root, state=tmp_path / "state"
    )
    run("query trial_catalog", data=odd.root, save=tmp_path / "trial")
    assert odd.spark.read.parquet(f"{tmp_path}/trial").count() == odd.catalog().count()
    with pytest.raises(SystemExit):
        run("query no_such_query", data=odd.root)
