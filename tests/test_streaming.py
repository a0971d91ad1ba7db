from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from rowkeep.jobs import dataset, streams
from rowkeep.operators.records import KeyColumn
from rowkeep.plans.file_load import FileFeed
from rowkeep.session import from_records
from rowkeep.sources.layout import DELIMITED, FileLayout
from rowkeep.streaming import changes, files, upserts
from rowkeep.streaming.upserts import KeyedTable
from rowkeep.warehouse import LoadLog
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.folders import write_files, list_files

FEED = FileFeed(
    "shop",
    "items",
    path="in",
    layout=FileLayout(DELIMITED, ("id", "name")),
    keys=(KeyColumn("id", "int"),),
    archive_path="done",
)


def fail_once_after(monkeypatch, target, method_name):
    """Patch a method to raise once after it completes, so Spark replays the micro-batch on restart."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(target, method_name, original)
        raise RuntimeError("stopped before progress was saved")

    monkeypatch.setattr(target, method_name, call_then_fail)


def assert_names(warehouse, expected):
    versions = (
        warehouse.history(FEED.history_name)
        .read()
        .orderBy("load_id", "load_seq")
        .collect()
    )
    assert [row.name for row in versions] == list(expected)
    assert [row.is_current for row in versions] == [0] * (len(expected) - 1) + [1]


def test_single_file_batches_merge_in_arrival_then_name_order(
    warehouse, zone, tmp_path
):
    write_files(tmp_path / "in", {"z.txt": "id|name\n1|A"}, modified=100)
    write_files(
        tmp_path / "in",
        {
            "c[1].txt": "id|name\n1|D",
            "a.txt": "id|name\n1|B",
            "b b.TXT": "id|name\n1|C",
        },
        modified=200,
    )
    write_files(
        tmp_path / "in", {"_last.txt": "id|name\n1|A", "empty.txt": ""}, modified=300
    )
    files.drain_feed(warehouse, zone, FEED, max_files_per_trigger=1)
    assert_names(warehouse, "ABCDA")
    assert list_files(tmp_path / "in") == []
    assert list_files(tmp_path / "rejected") == ["shop/items/empty.txt"]


def test_micro_batches_do_not_relist_folder(warehouse, zone, tmp_path, monkeypatch):
    for modified, name in enumerate("ABC", 1):
        write_files(tmp_path / "in", {f"{name}.txt": f"id|name\n1|{name}"}, modified)
    monkeypatch.setattr(zone, "list", Mock(wraps=zone.list))
    query = files.stream_feed(warehouse, zone, FEED, max_files_per_trigger=1)
    query.awaitTermination()
    assert_names(warehouse, "ABC")
    assert (query.lastProgress.batchId, zone.list.call_count) == (2, 1)


def test_running_stream_handles_special_characters_in_file_names(
    warehouse, zone, tmp_path
):
    query = files.stream_feed(
        warehouse, zone, FEED, trigger={"processingTime": "100 milliseconds"}
    )
    try:
        for name, file_name in (("A", "a b+c%20.txt"), ("B", "é:[1].txt")):
            write_files(tmp_path, {file_name: f"id|name\n1|{name}"})
            (tmp_path / file_name).rename(tmp_path / "in" / file_name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_names(warehouse, "AB")


def test_stream_ingests_new_file_with_reused_name(warehouse, zone, tmp_path):
    for modified, name in ((100, "A"), (200, "B")):
        write_files(tmp_path / "in", {"daily.txt": f"id|name\n1|{name}"}, modified)
        files.drain_feed(warehouse, zone, FEED)
    assert_names(warehouse, "AB")


def test_replaying_file_batch_is_idempotent(warehouse, zone, tmp_path, monkeypatch):
    write_files(
        tmp_path / "in",
        {"1.txt": "id|name\n1|A", "2.txt": "id|name\n1|B"},
        modified=100,
    )
    fail_once_after(monkeypatch, LoadLog, "complete")
    with pytest.raises(StreamingQueryException):
        files.drain_feed(warehouse, zone, FEED)
    files.drain_feed(warehouse.reopened(), zone, FEED)
    assert_names(warehouse, "AB")
    assert list_files(tmp_path / "done") == ["1.txt", "2.txt"]


@pytest.fixture
def replay(spark, odd_dir):
    replay = changes.FeedReplay(
        dataset.read_table(spark, odd_dir, "tracked_changes"), deliveries=3
    )
    replay.deliver(everything=True)
    return replay


def test_replaying_change_batch_is_idempotent(spark, odd_dir, replay, monkeypatch):
    warehouse = dataset.create_seeded_warehouse(spark, odd_dir, "claim_history")
    claims_df = dataset.read_table(spark, odd_dir, "claims")

    def run_stream():
        claim_changes_df = replay.stream().filter("table_name = 'claims'")
        changes.stream_to_history(
            warehouse.reopened(), dataset.CLAIMS, claim_changes_df, lambda: claims_df
        ).awaitTermination()

    fail_once_after(monkeypatch, LoadLog, "complete")
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert warehouse.log.entries().filter("status = 'COMPLETE'").count() == 4
    versions_df = dataset.claim_history(warehouse).read()
    actual_df = versions_df.selectExpr(
        "claim_id", "version_id AS stored_version_id", "record_hash", "is_current"
    )
    assert_matches_sql(actual_df, odd_dir, streams.STREAMED_HISTORY_SQL)


@pytest.mark.parametrize(
    ("start", "keys", "statement"),
    [
        (changes.stream_net_changes, [dataset.CHANGE_KEY], streams.NET_CHANGES_SQL),
        (changes.stream_hourly_volume, [], streams.HOURLY_VOLUME_SQL),
    ],
    ids=["net", "volume"],
)
def test_aggregations_recover_from_failure_between_batches(
    warehouse, odd_dir, replay, monkeypatch, start, keys, statement
):
    original_upsert = KeyedTable.upsert
    should_fail = iter([False, True, False, False])

    def upsert_then_fail_on_second_batch(table, df):
        original_upsert(table, df)
        if next(should_fail):
            raise RuntimeError("stopped before progress was saved")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail_on_second_batch)
    with pytest.raises(StreamingQueryException):
        start(warehouse, "result", replay.stream(), *keys).awaitTermination()
    start(warehouse, "result", replay.stream(), *keys).awaitTermination()
    assert_matches_sql(
        KeyedTable(warehouse.derived("result")).read(), odd_dir, statement
    )


def test_hourly_volume_deduplicates_changes_without_streaming_state(spark, warehouse):
    change_exprs = [
        "'t' AS table_name",
        "'U' AS operation",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS committed_at",
    ]
    replay = changes.FeedReplay(
        spark.range(90_000).selectExpr("least(id, 2) AS change_version", *change_exprs),
        deliveries=1,
    )
    replay.deliver()
    query = changes.stream_hourly_volume(warehouse, "result", replay.stream())
    query.awaitTermination()
    assert_rows(
        KeyedTable(warehouse.derived("result")).read(),
        [("t", datetime(2024, 3, 10, 2), 3, 0, 3, 0, 2)],
    )
    assert query.lastProgress.stateOperators == []


def test_upserts_keep_latest_row_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upserts, "_WRITES_BETWEEN_COMPACTIONS", 3)
    table = KeyedTable(warehouse.derived("seen"))
    schema = StructType.fromDDL("id INT, at TIMESTAMP_NTZ")
    table.create(schema, ["id"])
    for day in range(1, 7):
        table.upsert(from_records(spark, [(day % 4, datetime(2024, 1, day))], schema))
    assert_rows(
        table.read(), [(day % 4, datetime(2024, 1, day)) for day in range(3, 7)]
    )
    assert len(warehouse.derived("seen").parts()) <= 3
