"""Test upserts, compaction and deletes on Parquet tables, including recovery from interrupted writes."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from postpulse.functions.times import as_utc
from postpulse.jobs.archive import compact_and_report, status_archive
from postpulse.schemas import STATUS_SCHEMA
from postpulse.sources import scratch
from postpulse.sources.files import Location
from postpulse.sources.keyed import KeyedTable, TableSpec
from tests.support import (
    Stopped,
    at,
    list_data_files,
    make_df,
    rows,
    make_status,
    stop_at_call,
)

BATCHES = [
    [make_status(1, at(0), text="first"), make_status(2, at(1)), make_status(2, at(1))],
    [make_status(3, at(days=1)), make_status(1, at(days=2), text="last")],
    [make_status(1, at(5), text="between"), make_status(3, at(days=2))],
]
EXPECTED_CURRENT_ROWS = [(1, at(days=2)), (2, at(1)), (3, at(days=2))]


def make_populated_table(spark, path):
    table = status_archive(spark, str(path))
    for batch in BATCHES:
        table.upsert(make_df(spark, "statuses", batch))
    return table


def read_current_rows(table, since=None):
    return rows(table.read(since), "id", "received_at")


def test_compaction_keeps_latest_version_and_reduces_file_count(spark, tmp_path):
    table = make_populated_table(spark, tmp_path / "t")
    initial_file_count = len(list_data_files(table.files.root.path))
    assert read_current_rows(table) == EXPECTED_CURRENT_ROWS
    assert rows(compact_and_report(table), "rows_before", "rows_after") == [
        (1, 0),
        (2, 2),
        (4, 1),
    ]
    assert rows(table.versions(), "id", "received_at") == EXPECTED_CURRENT_ROWS
    assert rows(table.read().filter("id = 1"), "text") == [("last",)]

    compacted_files = list_data_files(table.files.root.path)
    table.compact()
    assert (
        list_data_files(table.files.root.path) == compacted_files
        and len(compacted_files) < initial_file_count
    )


def test_compaction_report_does_not_rescan_files(spark, tmp_path, monkeypatch):
    table = make_populated_table(spark, tmp_path / "t")
    table.compact()
    table.upsert(make_df(spark, "statuses", [make_status(9, at(days=5))] * 2))
    scanned_files = []
    original_scan = table.files.scan

    def scan_spy(*folders):
        df = original_scan(*folders)
        scanned_files.extend(
            file.rpartition("/")[2]
            for file in df.inputFiles()
            if "revision=open" not in file
        )
        return df

    monkeypatch.setattr(table.files, "scan", scan_spy)
    assert rows(compact_and_report(table)) == [
        (at(0).date(), 1, 1, at(1), at(1)),
        (at(days=2).date(), 2, 2, at(days=2), at(days=2)),
        (at(days=5).date(), 2, 1, at(days=5), at(days=5)),
    ]
    assert sorted(scanned_files) == sorted(
        file.name for file in list_data_files(table.files.root.path)
    )


@pytest.mark.parametrize("key", [("id",), ("id", "received_at")])
def test_compaction_report_handles_empty_table_nulls_and_sentinel_dates(
    spark, tmp_path, key
):
    table = KeyedTable(
        spark,
        str(tmp_path / "t"),
        TableSpec(STATUS_SCHEMA, key, ("received_at",), time="received_at"),
    )
    assert rows(compact_and_report(table)) == []
    min_ts = as_utc(datetime.min)
    max_ts = as_utc(datetime.max)
    table.upsert(
        make_df(
            spark,
            "statuses",
            [
                make_status(1, None),
                make_status(2, min_ts),
                make_status(None),
                make_status(3, max_ts),
            ]
            * 2,
        )
    )
    for rows_before in (2, 1):
        dated_rows = [
            (ts.date(), rows_before, 1, ts, ts) for ts in (min_ts, at(0), max_ts)
        ]
        assert rows(compact_and_report(table)) == [
            (None, rows_before, 1, None, None),
            *dated_rows,
        ]


def test_compaction_interrupted_at_any_rename_loses_no_rows(spark, tmp_path):
    for rename_count in count():
        table = make_populated_table(spark, tmp_path / f"t{rename_count}")
        try:
            with stop_at_call(Location, "move_to", rename_count):
                table.compact()
        except Stopped:
            assert read_current_rows(table) == EXPECTED_CURRENT_ROWS
            table.compact()
            assert rows(table.versions(), "id", "received_at") == EXPECTED_CURRENT_ROWS
        else:
            break
    assert rename_count > 3


def test_uncommitted_replacement_has_no_effect(spark, tmp_path):
    table = make_populated_table(spark, tmp_path / "t")
    staged_name = table.stage(table.versions().limit(0), table.days_between())
    assert table.files.uncommitted() == [staged_name]
    assert read_current_rows(table) == EXPECTED_CURRENT_ROWS


def test_upsert_into_old_partition_removes_row_from_recent_reads(
    spark, tmp_path, any_size
):
    table = KeyedTable(
        spark,
        str(tmp_path / "t"),
        TableSpec(STATUS_SCHEMA, ("id",), ("received_at",), time="posted_at"),
    )
    table.load(
        make_df(
            spark,
            "statuses",
            [make_status(i, at(0), posted_at=at(days=3)) for i in (1, 2, 3)],
        )
    )
    table.upsert(
        make_df(
            spark,
            "statuses",
            [
                make_status(1, at(1), posted_at=at(0)),
                make_status(3, at(1), posted_at=None),
            ],
        )
    )
    for _ in range(2):
        assert read_current_rows(table, since=at(days=3)) == [(2, at(0))]
        assert read_current_rows(table, since=at(days=9)) == []
        assert read_current_rows(table) == [(1, at(1)), (2, at(0)), (3, at(1))]
        table.compact()
    assert table.versions().count() == 3


@pytest.mark.parametrize("written", [at(70), at(10), None])
def test_read_since_handles_null_ids_duplicates_and_old_or_null_versions(
    spark, tmp_path, written
):
    table = KeyedTable(
        spark,
        str(tmp_path / "t"),
        TableSpec(STATUS_SCHEMA, ("id",), ("received_at",), time="posted_at"),
    )
    assert read_current_rows(table, since=at(60)) == []
    in_range = [
        make_status(None, at(61)),
        make_status(1, at(60)),
        *(make_status(i, written, posted_at=at(70)) for i in (2, 3)),
    ]
    out_of_range = [
        make_status(None, at(0)),
        make_status(1, None, posted_at=at(0)),
        make_status(3, at(71), posted_at=None),
    ]
    for _ in range(2):
        table.upsert(make_df(spark, "statuses", (in_range + out_of_range) * 2))
        assert read_current_rows(table, since=at(60)) == [
            (None, at(61)),
            (1, at(60)),
            (2, written),
        ]
        table.compact()


def test_delete_keys_purges_rows_without_rewriting_other_partitions(
    spark, tmp_path, any_size
):
    table = make_populated_table(spark, tmp_path / "t")
    table.compact()
    first_day_files = list_data_files(str(tmp_path / "t" / "day=2024-01-01"))
    for _ in range(2):
        table.delete_keys(
            make_df(
                spark, "statuses", [make_status(1), make_status(1), make_status(404)]
            )
        )
        files = list_data_files(table.files.root.path)
        assert sorted(
            i for file in files for i in pq.ParquetFile(file).read()["id"].to_pylist()
        ) == [2, 3]
        assert set(first_day_files) <= set(files)


def test_superseded_files_are_retained_unless_folder_was_created_by_this_run(
    spark, tmp_path
):
    external_table = make_populated_table(spark, tmp_path / "t")
    scratch_table = make_populated_table(
        spark, f"{scratch.create_folder(spark, 'test')}/t"
    )
    initial_file_count = len(list_data_files(external_table.files.root.path))
    external_table.compact()
    scratch_table.compact()
    assert (
        len(list_data_files(external_table.files.superseded.path)) == initial_file_count
    )
    assert list_data_files(scratch_table.files.superseded.path) == []
    assert not scratch.discard(external_table.files.root) and not scratch.discard(
        scratch.get_shared_folder(spark)
    )


def test_scratch_folders_are_deleted_on_context_exit(spark):
    with scratch.cleaned_up(spark):
        saved = scratch.save(spark.range(5), "test")
        assert saved.size == saved.rows.count() == 5
        assert spark.conf.get("spark.checkpoint.dir") in saved.location.path
    assert not saved.location.exists()


def test_shared_folder_must_be_configured_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        scratch.create_folder(spark, "test")
