from rowkeep.operators.snapshots import capture_changes, build_snapshot_versions
from rowkeep.operators.temporal import join_as_of
from rowkeep.plans.snapshot_load import backfill_snapshot, load_snapshots
from rowkeep.session import from_records
from rowkeep.warehouse import Feed, MergeCounts
from tests.support.compare import assert_rows

FEED = Feed("shop", "members")


def build_snapshots(spark, **members):
    """Build snapshots 10, 20, ... from a string per member: one letter per snapshot value, or "." if absent."""
    records = [
        (name, 10 * snapshot_no, value)
        for name, values in members.items()
        for snapshot_no, value in enumerate(values, 1)
        if value != "."
    ]
    return from_records(spark, records, "name STRING, copy INT, value STRING")


def test_reappearing_key_emits_delete_then_insert(spark):
    changes_df = capture_changes(
        build_snapshots(spark, stays="AAAA", returns="A..A", changes=".AB."),
        ["name"],
        "copy",
    )
    expected = [
        ("returns", 20, 2, "D"),
        ("returns", 40, 4, "I"),
        ("changes", 20, 2, "I"),
        ("changes", 30, 3, "U"),
        ("changes", 40, 4, "D"),
    ]
    assert_rows(changes_df, expected)


def test_reloading_latest_snapshot_is_idempotent(spark, warehouse):
    snapshots_df = build_snapshots(spark, flips="ABA", returns="A.A")
    assert load_snapshots(
        warehouse, FEED, snapshots_df, ["name"], "copy"
    ) == MergeCounts(4, 0)
    assert (
        load_snapshots(
            warehouse, FEED, snapshots_df.filter("copy = 30"), ["name"], "copy"
        )
        == MergeCounts()
    )


def test_backfilling_late_snapshot_adds_and_removes_adjacent_versions(spark, warehouse):
    snapshots_df = build_snapshots(
        spark, revives="ABA", earlier="ABB", same="AAB", last="AB.", first=".AA"
    )
    load_snapshots(warehouse, FEED, snapshots_df.filter("copy != 20"), ["name"], "copy")
    backfill_snapshot(warehouse, FEED, snapshots_df, "copy", 20)
    expected = {
        "revives": [10, 20, 30],
        "earlier": [10, 20],
        "same": [10, 30],
        "last": [10, 20],
        "first": [20],
    }
    versions = [
        (name, snapshot_id, int(snapshot_id == snapshot_ids[-1]))
        for name, snapshot_ids in expected.items()
        for snapshot_id in snapshot_ids
    ]
    assert_rows(
        warehouse.history(FEED.history_name).read(),
        versions,
        "name",
        "copy",
        "is_current",
    )


def test_as_of_join_matches_effective_version_and_keeps_unmatched_rows(spark):
    versions_df = build_snapshot_versions(
        build_snapshots(spark, ann="A.AB"), ["name"], "copy"
    )
    expected = [
        ("ann", 9, None),
        ("ann", 10, "A"),
        ("ann", 39, "A"),
        ("ann", 40, "B"),
        ("ann", None, None),
        (None, 40, None),
    ]
    visits_df = from_records(
        spark, [row[:2] for row in expected], "name STRING, day INT"
    )
    assert_rows(
        join_as_of(visits_df, versions_df, ["name"], "day"),
        expected,
        "name",
        "day",
        "value",
    )
