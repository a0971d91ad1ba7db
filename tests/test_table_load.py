from dataclasses import replace
from datetime import datetime, timedelta
from itertools import islice
from pathlib import Path

import pytest

from rowkeep.operators import changes
from rowkeep.plans.catch_up import CatchUpStep, catch_up
from rowkeep.plans.table_load import WriteTarget, load_table, promote_stage
from rowkeep.session import from_records
from rowkeep.sources.tables import ReplicatedTable
from rowkeep.warehouse import Feed, MergeCounts
from tests.support.compare import assert_rows

FEED = Feed("shop", "items")
CHANGE_COLUMNS = "change_version BIGINT, id INT, operation STRING, table_name STRING, committed_at TIMESTAMP_NTZ"


def items(spark, rows, change_rows, schema="id INT, name STRING"):
    """Build a source table in which change version n is committed n days after 2024-01-01."""
    feed = [
        (*change, "items", datetime(2024, 1, 1) + timedelta(change[0]))
        for change in change_rows
    ]
    return ReplicatedTable(
        "shop",
        "items",
        ("id",),
        from_records(spark, rows, schema),
        from_records(spark, feed, CHANGE_COLUMNS),
    )


@pytest.fixture
def first(spark):
    return items(spark, [(1, "a"), (2, "b"), (3, "c")], [])


@pytest.fixture
def later(spark):
    return items(
        spark,
        [(1, "a"), (2, "x"), (4, "d")],
        [(1, 2, "U"), (2, 2, "U"), (2, 2, "U"), (3, 3, "D"), (9, 4, "I")],
    )


def assert_both_versions_retained(warehouse):
    expected = [(1, "a", 1), (2, "b", 0), (2, "x", 1), (3, "c", 1), (4, "d", 1)]
    assert_rows(
        warehouse.history(FEED.history_name).read(),
        expected,
        "id",
        "name",
        "is_current",
    )


@pytest.mark.parametrize("route", [WriteTarget.HISTORY_ONLY, WriteTarget.THROUGH_STAGE])
@pytest.mark.parametrize(("in_full", "rows_read"), [(False, 2), (True, 3)])
def test_write_targets_and_load_modes_produce_same_history(
    warehouse, first, later, route, in_full, rows_read
):
    assert load_table(warehouse, first, route).load.change_version == 0
    result = load_table(warehouse, later, route, in_full=in_full)
    assert (result.rows_read, result.merged) == (rows_read, MergeCounts(2, 1))
    assert load_table(warehouse, later, route, in_full=in_full).merged == MergeCounts()
    assert warehouse.stage(FEED.stage_name).exists() == (
        route == WriteTarget.THROUGH_STAGE
    )
    assert_both_versions_retained(warehouse)


def test_uncommitted_load_is_not_visible(warehouse, first, later):
    load_table(warehouse, first)
    assert load_table(warehouse, later, commit=False).merged == MergeCounts(2, 1)
    assert_rows(
        warehouse.history(FEED.history_name).current(), [("a",), ("b",), ("c",)], "name"
    )
    assert load_table(warehouse.reopened(), later).merged == MergeCounts(2, 1)
    assert_both_versions_retained(warehouse)


def test_staged_rows_can_be_promoted_later(warehouse, first, later):
    load_table(warehouse, first)
    stage_result = load_table(warehouse, later, WriteTarget.STAGE_ONLY)
    assert_rows(warehouse.stage(FEED.stage_name).read(), [(2, "x"), (4, "d")])
    for expected_counts in (MergeCounts(2, 1), MergeCounts()):
        with warehouse.log.load(
            "shop", "items", stage_result.load.change_version
        ) as load:
            assert (
                promote_stage(
                    warehouse.reopened(), stage_result.registration.logical_id, load
                )
                == expected_counts
            )
    assert_both_versions_retained(warehouse)


@pytest.mark.parametrize("route", [WriteTarget.HISTORY_ONLY, WriteTarget.THROUGH_STAGE])
def test_next_merge_includes_changes_from_stage_only_loads(
    spark, warehouse, first, later, route
):
    load_table(warehouse, first)
    interim = items(spark, [(1, "a"), (2, "x"), (3, "c")], [(2, 2, "U")])
    assert [
        load_table(warehouse, source, WriteTarget.STAGE_ONLY).rows_read
        for source in (interim, later)
    ] == [1, 1]
    assert load_table(warehouse.reopened(), later, route).rows_read == 2
    assert_both_versions_retained(warehouse)


def test_source_columns_colliding_with_system_columns_are_prefixed(spark, warehouse):
    schema = "id INT, load_id STRING, source_load_id STRING, LOAD_SEQ STRING"
    load_table(warehouse, items(spark, [(1, "a", "b", "c")], [], schema))
    load_table(
        warehouse,
        items(spark, [(1, "x", "b", "c")], [(1, 1, "U")], schema),
        WriteTarget.HISTORY_ONLY,
    )
    columns = (
        "load_id",
        "source_source_load_id",
        "source_load_id",
        "source_LOAD_SEQ",
        "is_current",
    )
    assert_rows(
        warehouse.history(FEED.history_name).read(),
        [(1, "a", "b", "c", 0), (2, "x", "b", "c", 1)],
        *columns,
    )


def test_batch_size_defaults_to_registered_value(warehouse, first):
    load_table(warehouse, first, batch_size=10_000)
    assert load_table(warehouse.reopened(), first).registration.batch_size == 10_000
    assert_rows(warehouse.registry.read(), [(10_000,)], "batch_size")


def test_first_merge_after_stage_only_load_is_full_load(warehouse, first, later):
    load_table(warehouse, first, WriteTarget.STAGE_ONLY)
    assert load_table(warehouse, later).merged == MergeCounts(3, 0)


def test_changes_beyond_retention_force_full_load(warehouse, first, later):
    load_table(warehouse, first)
    assert (
        load_table(warehouse, replace(later, retention=timedelta(days=7))).rows_read
        == 3
    )


def test_batch_size_limits_rows_per_file(spark, warehouse):
    source = ReplicatedTable("shop", "items", ("id",), spark.range(0, 10, 1, 1))
    load_table(warehouse, source, batch_size=3)
    assert len(list(Path(warehouse.root).glob("psa/*/versions/*1/*.parquet"))) == 4


def test_new_source_column_requires_schema_evolution(spark, warehouse, first):
    load_table(warehouse, first)
    evolved_source = items(
        spark,
        [(1, "a", None), (2, "b", 5)],
        [(1, 1, "U")],
        "id INT, name STRING, size INT",
    )
    with pytest.raises(ValueError, match="size"):
        load_table(warehouse, evolved_source)
    results = [
        load_table(warehouse, evolved_source, follows_columns=True) for _ in range(2)
    ]
    assert [(result.rows_read, result.merged) for result in results] == [
        (2, MergeCounts(1, 1)),
        (0, MergeCounts()),
    ]
    assert_rows(
        warehouse.history(FEED.history_name).current(),
        [(1, None), (2, 5), (3, None)],
        "id",
        "size",
    )


def test_catch_up_preserves_transaction_boundaries_and_resumes_from_log(
    spark, warehouse
):
    change_rows = [
        (1, 1, "I"),
        (2, 1, "U"),
        (2, 1, "U"),
        *((5, key, "I") for key in (2, 3, 4, 5)),
        (7, 5, "D"),
        (8, 6, "I"),
    ]
    source = items(spark, [(key, "v") for key in (1, 2, 3, 4, 6)], change_rows)
    assert list(islice(catch_up(warehouse, source, parts=4), 2)) == [
        CatchUpStep(1, 2, 2, 1, 1),
        CatchUpStep(5, 5, 4, 4, 3),
    ]
    assert list(catch_up(warehouse.reopened(), source, parts=1)) == [
        CatchUpStep(7, 8, 2, 2, 1)
    ]
    assert list(catch_up(warehouse, source, parts=4)) == []
    assert_rows(
        warehouse.history(FEED.history_name).read(),
        [(1,), (2,), (3,), (4,), (6,)],
        "id",
    )


def test_computes_net_operation_per_key(spark):
    change_rows = [
        (2, 1, "U"),
        (1, 1, "I"),
        (1, 2, "I"),
        (2, 2, "D"),
        (1, 3, "D"),
        (2, 3, "I"),
    ]
    net_changes_df = changes.compute_net_changes(
        items(spark, [], change_rows).changes, ["id"]
    )
    assert_rows(net_changes_df, [(1, "I"), (2, "D"), (3, "U")], "id", "operation")


def test_lookup_by_key_matches_literal_values(spark):
    df = from_records(
        spark, [(1, "o'b"), (1, "x"), (2, "o'b")], "id INT, `last name` STRING"
    )
    assert_rows(changes.lookup_by_key(df, {"id": 1, "last name": "o'b"}), [(1, "o'b")])
