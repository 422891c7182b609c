"""Tests for the CLI and scratch directory management."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.extracts import TINY_EXTRACT
from tests.maps import make_delivery
from tests.support import collect_sorted_rows, write_files, write_rows
from wayfold.cli import find_queries, main
from wayfold.schemas import DELIVERY
from wayfold.workspace import (
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)


def test_chained_commands_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *args):
        main([*command.format(tmp_path).split(), *args])
        return capsys.readouterr().out

    write_files(tmp_path / "xml", {"tiny.osm": TINY_EXTRACT})
    updated_node = make_delivery(1, id="3", version="2", tags=[("amenity", "bank")])
    write_rows(tmp_path / "later/1.parquet", [updated_node], DELIVERY)

    assert "accepted" in run_cli(
        "extract-csv {0}/xml {0}/csv --strict --street-rules whole_words"
    )
    assert "rows_after" in run_cli("load {0}/csv {0}/tables")
    assert "Applied 1 elements" in run_cli("upsert {0}/later {0}/tables")
    assert "Applied 0 deletions" in run_cli("delete {0}/later {0}/tables")
    assert "Hosur Rd" in run_cli("sql {0}/tables", "SELECT value FROM way_tags")
    assert "bank" in run_cli("stream top_amenities {0}/later {0}/stream")
    run_cli("query top_amenities {0}/tables --set limit=1 --save {0}/top")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/top")) == [("bank", 2)]


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("run", "top_banks"),
        ("extract-tables", "accepted"),
        ("merge", "relation"),
        ("ingest", ""),
    ],
)
def test_commands_read_extracts_and_write_parquet(
    spark, tmp_path, capsys, command, shown
):
    input_dir = write_files(tmp_path / "xml", {"tiny.osm": TINY_EXTRACT})
    main([command, input_dir, str(tmp_path / "out")])
    assert shown in capsys.readouterr().out
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_user_errors_exit_with_one_line_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table node_tags"):
        main(["query", "top_banks", str(tmp_path)])
    with pytest.raises(SystemExit, match="top_banks takes keyword, limit"):
        main(["query", "top_banks", str(tmp_path), "--set", "k=3"])


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert "report_suite" in find_queries()
    assert all(name in help_text for name in find_queries())


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(
            spark,
            [
                lambda: materialize(materialized_df),
                lambda: new_scratch_path(spark, "unused"),
            ],
        )
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert materialized_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
