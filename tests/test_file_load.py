import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from rowkeep.operators.records import KeyColumn
from rowkeep.plans import file_load
from rowkeep.plans.file_load import FileFeed, commit_files, load_feed
from rowkeep.session import from_records
from rowkeep.sources import landing
from rowkeep.sources.landing import ScratchLandingZone
from rowkeep.sources.layout import DELIMITED, FileLayout
from rowkeep.warehouse import MergeCounts
from tests.support.compare import assert_rows
from tests.support.folders import write_files, list_files

FEED = FileFeed(
    "shop",
    "items",
    path="in",
    layout=FileLayout(DELIMITED, ("id", "name")),
    keys=(KeyColumn("id", "int"),),
    archive_path="done",
    rejected_path="bad",
)


def assert_versions(warehouse, expected):
    assert_rows(
        warehouse.history(FEED.history_name).read(),
        expected,
        "id",
        "name",
        "source_file_name",
        "is_current",
    )


def test_routes_each_file_and_record_to_one_destination(warehouse, zone, tmp_path):
    files = {
        "1.txt": "id|name\n1|A\n01|A\n2|x\n2|y\n2|y\nnope|z\n|z",
        "2.CSV": "name|id\nB|1",
        "3.txt": "id|name\n1|A",
        "4.txt": "",
        "5.dat": "id|name\n9|ignored",
        "old/6.txt": "id|name\n9|ignored",
    }
    write_files(tmp_path / "in", files)
    result = load_feed(warehouse, zone, FEED)

    assert (
        result.files_loaded,
        result.files_rejected,
        result.rows_read,
        result.rows_quarantined,
    ) == (3, 1, 9, 5)
    assert_versions(
        warehouse, [(1, "A", "1.txt", 0), (1, "B", "2.CSV", 0), (1, "A", "3.txt", 1)]
    )
    assert warehouse.stage(FEED.stage_name).read().count() == 9
    expected_rejects = [
        *[("2", "CONFLICTING_KEY")] * 3,
        ("nope", "NOT_A_NUMBER"),
        (None, "NULL_KEY"),
    ]
    assert_rows(
        warehouse.quarantine(FEED.history_name).read(),
        expected_rejects,
        "id",
        "reject_reason",
    )
    expected_ledger = [
        ("1.txt", None, 7),
        ("2.CSV", None, 1),
        ("3.txt", None, 1),
        ("4.txt", "NO_HEADER", None),
    ]
    assert_rows(
        warehouse.file_ledger(FEED.history_name).read(),
        expected_ledger,
        "file_name",
        "fault",
        "records",
    )
    assert list_files(tmp_path / "in") == ["5.dat", "old/6.txt"]
    assert list_files(tmp_path / "done") == ["1.txt", "2.CSV", "3.txt"]
    assert list_files(tmp_path / "bad") == ["4.txt"]


def test_already_committed_files_are_archived_without_reprocessing(
    warehouse, zone, tmp_path
):
    write_files(tmp_path / "in", {"2.txt": "id|name\n1|A", "3.txt": "id|name\n1|B"})
    commit_files(warehouse, FEED, zone.list("in"))
    write_files(tmp_path / "in", {"0.txt": "id|name\n1|B", "1.txt": "id|name\n1|C"})
    assert load_feed(warehouse.reopened(), zone, FEED).merged == MergeCounts(1, 1)
    assert_versions(
        warehouse, [(1, "A", "2.txt", 0), (1, "B", "3.txt", 0), (1, "C", "1.txt", 1)]
    )
    assert list_files(tmp_path / "in") == []


def test_failure_before_commit_leaves_files_for_retry(
    warehouse, zone, tmp_path, monkeypatch
):
    write_files(tmp_path / "in", {"1.txt": "id|name\n1|A"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(file_load, "rejected_records", lambda *_: 1 / 0)
        load_feed(warehouse, zone, FEED)
    assert_versions(warehouse, [])
    assert list_files(tmp_path / "in") == ["1.txt"]
    load_feed(warehouse, zone, FEED)
    assert_versions(warehouse, [(1, "A", "1.txt", 1)])


def test_reused_file_name_does_not_overwrite_archive(warehouse, zone, tmp_path):
    for mtime, name in enumerate("AB", 1):
        write_files(
            tmp_path / "in", {"daily.txt": f"id|name\n1|{name}"}, modified=mtime
        )
        load_feed(warehouse, zone, FEED)
    assert_versions(warehouse, [(1, "A", "daily.txt", 0), (1, "B", "daily.txt", 1)])
    assert list_files(tmp_path / "done") == ["2000000000/daily.txt", "daily.txt"]


def test_first_header_determines_schema(warehouse, zone, tmp_path):
    feed = replace(
        FEED, layout=FileLayout(DELIMITED), keys=(KeyColumn("ITEM NO.", "int"),)
    )
    assert load_feed(warehouse, zone, feed).rows_read == 0
    write_files(tmp_path / "in", {"2.txt": "Item No.|Count|rows\n1|2|3"})
    load_feed(warehouse, zone, feed)
    write_files(
        tmp_path / "in",
        {"0.txt": "item no.|extra\n1|2", "1.txt": "count|item no.\n5|1"},
    )
    assert load_feed(warehouse, zone, feed).files_rejected == 1
    assert_rows(
        warehouse.history(feed.history_name).current(),
        [(1, "5", None)],
        "`Item No.`",
        "Count",
        "rows",
    )


def test_staged_files_are_merged_into_history_on_next_promotion(
    warehouse, zone, tmp_path
):
    write_files(tmp_path / "in", {"1.txt": "id|name\n1|A"})
    load_feed(warehouse, zone, FEED)
    for mtime, name in enumerate("BC", 1):
        write_files(
            tmp_path / "in", {"daily.txt": f"id|name\n1|{name}\n?|X"}, modified=mtime
        )
        assert load_feed(warehouse, zone, FEED, promote=False).rows_read == 2
    assert_versions(warehouse, [(1, "A", "1.txt", 1)])
    assert_rows(warehouse.stage(FEED.stage_name).read(), [("C",), ("X",)], "name")

    results = [load_feed(warehouse.reopened(), zone, FEED) for _ in range(2)]
    assert [result.merged for result in results] == [MergeCounts(2, 1), MergeCounts()]
    assert [result.rows_quarantined for result in results] == [2, 0]
    assert_versions(
        warehouse,
        [(1, "A", "1.txt", 0), (1, "B", "daily.txt", 0), (1, "C", "daily.txt", 1)],
    )


def test_external_files_are_never_deleted_and_are_reported_as_left(
    warehouse, zone, tmp_path
):
    feed = replace(FEED, archive_path=None, delete_files=True)
    write_files(tmp_path / "in", {"1.txt": "id|name\n1|A", "2.txt": "id|name\n1|B"})
    results = [load_feed(warehouse, zone, feed) for _ in range(2)]
    assert [(result.files_loaded, result.files_left) for result in results] == [
        (2, 2),
        (0, 2),
    ]
    assert list_files(tmp_path / "in") == ["1.txt", "2.txt"]


@pytest.mark.parametrize("chunk_bytes", [4, 1000])
def test_content_change_adds_version_but_mtime_change_does_not(
    warehouse, zone, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(landing, "_DIGEST_CHUNK_BYTES", chunk_bytes)
    feed = replace(FEED, archive_path=None)
    write_files(
        tmp_path / "in",
        {"a.txt": "id|name\n1|old", "b.txt": "id|name\n1|new"},
        modified=1,
    )
    load_feed(warehouse, zone, feed)
    write_files(tmp_path / "in", {"a.txt": "id|name\n1|old"}, modified=2)
    result = load_feed(warehouse, zone, feed)
    assert (result.files_loaded, result.merged, result.files_left) == (
        0,
        MergeCounts(),
        2,
    )
    write_files(tmp_path / "in", {"a.txt": "id|name\n1|odd"}, modified=3)
    load_feed(warehouse, zone, feed)
    assert_versions(
        warehouse,
        [(1, "old", "a.txt", 0), (1, "new", "b.txt", 0), (1, "odd", "a.txt", 1)],
    )


def test_rejected_file_is_retried_on_redelivery(warehouse, zone, tmp_path):
    for mtime, delimiter in enumerate("|,", 1):
        write_files(tmp_path / "in", {"1.txt": "id,name\n1,A"}, mtime)
        load_feed(
            warehouse,
            zone,
            replace(FEED, layout=replace(FEED.layout, delimiter=delimiter)),
        )
    assert_versions(warehouse, [(1, "A", "1.txt", 1)])


def test_listing_is_written_to_shared_storage_as_multipart_manifest(
    zone, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_FILES_PER_MANIFEST_PART", 2)
    write_files(tmp_path / "in", {f"{size}.txt": "x" * size for size in range(5)})
    listing = zone.list("in")
    assert (
        listing.count,
        listing.total_bytes,
        listing.largest_bytes,
        len(listing.files.inputFiles()),
    ) == (5, 10, 4, 3)
    assert_rows(
        listing.files, [(f"{size}.txt", size) for size in range(5)], "file_name", "size"
    )


def test_load_cleans_up_scratch_data(spark, warehouse, zone, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    for name in "AB":
        write_files(tmp_path / "in", {f"{name}.txt": f"id|name\n1|{name}"})
        load_feed(warehouse, zone, FEED)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_source_columns_colliding_with_system_columns_are_prefixed(
    warehouse, zone, tmp_path
):
    feed = replace(
        FEED, layout=FileLayout(DELIMITED), keys=(KeyColumn("load_id", "int"),)
    )
    for name in "AB":
        write_files(
            tmp_path / "in", {f"{name}.txt": f"load_id|is_current\n7|{name}\n?|{name}"}
        )
        assert load_feed(warehouse, zone, feed).rows_quarantined == 1
    current_df = warehouse.history(feed.history_name).current()
    assert_rows(
        current_df, [(2, 7, "B")], "load_id", "source_load_id", "source_is_current"
    )


def test_scratch_zone_deletes_only_valid_files_it_delivered(spark, warehouse, tmp_path):
    zone = ScratchLandingZone(spark)
    feed = replace(FEED, archive_path=None, delete_files=True)
    files = [("in", "1.txt", "id|name\n1|A"), ("in", "2.txt", "unknown")]
    zone.deliver(
        from_records(spark, files, "folder STRING, file_name STRING, content STRING")
    )
    load_feed(warehouse, zone, feed)
    assert list_files(Path(zone.root)) == ["bad/2.txt"]

    write_files(tmp_path / "in", {"3.txt": "id|name\n1|B"})
    load_feed(
        warehouse, zone, replace(feed, path=os.path.relpath(tmp_path / "in", zone.root))
    )
    assert list_files(tmp_path / "in") == ["3.txt"]


def test_deliver_rejects_path_traversal(spark):
    files_df = from_records(
        spark,
        [("in", "../../escaped.txt", "")],
        "folder STRING, file_name STRING, content STRING",
    )
    with pytest.raises(PythonException, match="outside the landing zone"):
        ScratchLandingZone(spark).deliver(files_df)
