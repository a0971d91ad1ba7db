"""Check read and merge costs after many loads, with no table maintenance and automatic broadcast joins disabled."""

import math
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from rowkeep import storage
from rowkeep.operators.merge import RecordSpec
from rowkeep.operators.sieve import BROADCAST_ROWS_CONF, prefiltered_join
from rowkeep.plans.table_load import load_table
from rowkeep.sources.tables import ReplicatedTable
from rowkeep.warehouse import Warehouse
from rowkeep.warehouse.table import COMPACTION_THRESHOLD_PARTS
from tests.support.compare import assert_rows, collect_row_counts

KEYS, LOADS = 2000, 20


def get_changed_keys(load_no):
    """Return the keys a load changes: all in load 1, a third in load 4, and a small recurring set otherwise."""
    return range(0, KEYS, {1: 1, 4: 3}.get(load_no, 50 + load_no % 2))


@pytest.fixture(
    scope="module",
    params=[10**6, 10],
    ids=["few expiries", "too many expiries to broadcast"],
)
def history(request, spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS_CONF, request.param)
    history = Warehouse(session, str(tmp_path_factory.mktemp("warehouse"))).history(
        "PSA_A_B"
    )
    history.create(RecordSpec(StructType.fromDDL("id BIGINT, value INT"), ("id",)))
    for load_no in range(1, LOADS + 1):
        keys = get_changed_keys(load_no)
        with history.change() as load:
            batch_df = session.range(keys.start, keys.stop, keys.step).selectExpr(
                "id", f"{load_no} AS value"
            )
            history.merge(batch_df, load, key_count=len(keys))
    return history


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if re.search("QueryStage|AdaptiveSparkPlan", node.nodeName()):
            return sum_shuffle_records(
                node.plan() if "Stage" in node.nodeName() else node.executedPlan()
            )
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_compaction_preserves_versions_and_current_flags(history):
    versions = [
        (key, load_no)
        for load_no in range(1, LOADS + 1)
        for key in get_changed_keys(load_no)
    ]
    latest = dict(versions)
    expected = [
        (key, load_no, int(latest[key] == load_no)) for key, load_no in versions
    ]
    assert_rows(history.read(), expected, "id", "value", "is_current")
    assert_rows(history.current(), latest.items(), "id", "value")


def test_reading_current_rows_does_not_shuffle_history(history):
    assert count_shuffled_rows(history.current().repartition(2)) >= KEYS
    assert count_shuffled_rows(history.current()) < KEYS / 3
    assert count_shuffled_rows(history.read().filter("is_current = 1")) < KEYS / 3


def test_merge_lookup_does_not_scan_full_history(history):
    session = history.current().sparkSession
    lookup_df = history.current(session.range(100), key_count=100)
    assert history.read().count() > 1.6 * KEYS
    scanned_df = session.read.parquet(
        *(file for file in lookup_df.inputFiles() if "/expiries/" not in file)
    )
    assert scanned_df.count() < 1.25 * KEYS
    assert count_shuffled_rows(lookup_df) < KEYS / 2


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, configure):
    configure(BROADCAST_ROWS_CONF, 10)
    keys_df = spark.range(0, 100_000, 100).selectExpr("CAST(id AS INT) AS id")
    candidates = collect_row_counts(
        prefiltered_join(
            spark.range(100_000), keys_df, 1000, lambda df, _: df, keeps_others=False
        )
    )
    assert candidates >= collect_row_counts(keys_df) and len(candidates) < 1500


def test_append_only_table_has_bounded_part_count(spark, warehouse):
    table = warehouse.derived("appended")
    table.create(StructType.fromDDL("id BIGINT"))
    for row_id in range(2 * COMPACTION_THRESHOLD_PARTS):
        table.append(spark.range(row_id, row_id + 1, 1, 1))
    assert len(table.parts()) <= COMPACTION_THRESHOLD_PARTS + 1
    assert collect_row_counts(table.read()) == collect_row_counts(
        spark.range(2 * COMPACTION_THRESHOLD_PARTS)
    )


def test_metadata_io_grows_at_most_logarithmically_with_prior_loads(
    spark, tmp_path, monkeypatch
):
    def count_storage_calls(prior_loads):
        warehouse = Warehouse(spark, str(tmp_path / str(prior_loads)))
        load_table(warehouse, ReplicatedTable("a", "b", ("id",), spark.range(3)))
        for _ in range(prior_loads - 1):
            with warehouse.log.load("a", "b") as load:
                warehouse.history("PSA_A_B")._versions.alter(
                    load.id, written_by=load.id
                )
                warehouse.stage("STG_A_B").alter(written_by=load.id)
        spies = {
            name: Mock(wraps=getattr(storage, name))
            for name in ("list_folder", "read_bytes", "exists")
        }
        with monkeypatch.context() as patch:
            for name, spy in spies.items():
                patch.setattr(storage, name, spy)
            load_table(
                warehouse.reopened(), ReplicatedTable("a", "b", ("id",), spark.range(5))
            )
        return Counter({name: spy.call_count for name, spy in spies.items()})

    short_history_calls = count_storage_calls(5)
    long_history_calls = count_storage_calls(500)
    assert short_history_calls["list_folder"] == long_history_calls["list_folder"] == 0
    assert short_history_calls["read_bytes"] == long_history_calls["read_bytes"] < 15
    # Four journals have grown, and finding the latest entry of each takes a binary search.
    assert long_history_calls["exists"] - short_history_calls[
        "exists"
    ] <= 4 * 2 * math.log2(500 / 5)
