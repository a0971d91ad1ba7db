from datetime import datetime

import pytest

from rowkeep.functions.digests import DigestStyle
from rowkeep.jobs import dataset
from rowkeep.operators.audit import find_history_violations
from rowkeep.operators.sieve import BROADCAST_ROWS_CONF
from rowkeep.plans import upkeep
from rowkeep.plans.table_load import WriteTarget, load_table
from rowkeep.sources.tables import TableAddress
from rowkeep.warehouse import MergeCounts
from tests.support.compare import collect_row_counts


@pytest.fixture
def warehouse(spark, odd_dir):
    """Return a warehouse with an imported history table and one subsequent rowkeep load."""
    warehouse = dataset.create_seeded_warehouse(
        spark, odd_dir, "claim_history", "load_log"
    )
    assert reload_claims(warehouse, odd_dir).expired
    return warehouse


def reload_claims(warehouse, data_dir):
    claims = dataset.open_tracked_table(warehouse.spark, data_dir, "claims")
    return load_table(warehouse, claims, WriteTarget.HISTORY_ONLY, in_full=True).merged


def collect_history_rows(history, versions_df=None):
    return collect_row_counts(
        history.read() if versions_df is None else versions_df, *history.schema.names
    )


def test_compaction_preserves_rows_and_resume_version(warehouse, odd_dir):
    history = dataset.claim_history(warehouse)
    version = warehouse.log.resume_version("careplan", "claims")
    before = collect_history_rows(history)
    upkeep.compact(history)
    assert collect_history_rows(history) == before
    assert warehouse.log.resume_version("careplan", "claims") == version
    assert history.unused_folders()
    assert reload_claims(warehouse, odd_dir) == MergeCounts()


def test_merge_compacts_imported_history_without_changing_rows(
    warehouse, odd_dir, configure
):
    history = dataset.claim_history(warehouse)
    before = collect_history_rows(history)
    configure(BROADCAST_ROWS_CONF, 0)
    assert reload_claims(warehouse, odd_dir) == MergeCounts()
    assert collect_history_rows(history) == before
    assert all("/versions/" in file for file in history.current().inputFiles())


def test_repair_fixes_audit_violations_and_is_idempotent(warehouse):
    history = dataset.claim_history(warehouse)
    assert not find_history_violations(history.read(), ["claim_id"]).isEmpty()
    upkeep.repair(history)
    assert find_history_violations(history.read(), ["claim_id"]).isEmpty()
    repaired_rows = collect_history_rows(history)
    upkeep.repair(history)
    assert collect_history_rows(history) == repaired_rows


def test_uncommitted_rewrite_is_not_visible(warehouse):
    history = dataset.claim_history(warehouse)
    before = collect_history_rows(history)
    with pytest.raises(ZeroDivisionError), history.change() as load:
        history.rewrite(history.read().limit(0), load)
        raise ZeroDivisionError
    assert collect_history_rows(history) == before


def test_loads_use_new_digest_style_after_rehash(warehouse, odd_dir):
    history = dataset.claim_history(warehouse)
    upkeep.rehash_history(history, DigestStyle.WIDE)
    assert history.spec.digest == DigestStyle.WIDE
    assert reload_claims(warehouse, odd_dir) == MergeCounts()


def test_archiving_does_not_lose_or_duplicate_versions(warehouse):
    history = dataset.claim_history(warehouse)
    before = collect_history_rows(history)
    archived = [
        upkeep.archive_expired(warehouse, history, datetime(2024, 3, day))
        for day in (16, 16, 24)
    ]
    assert archived[0] and not archived[1] and archived[2]
    assert (
        collect_history_rows(history)
        + collect_history_rows(history, warehouse.archive(history.name).read())
        == before
    )


def test_archiving_preserves_historical_query_results(warehouse):
    history = dataset.claim_history(warehouse)

    def collect_historical_results():
        dfs = [history.as_of(datetime(2024, 3, 10)), history.validity_periods()]
        return [
            collect_row_counts(df, *sorted(df.drop("is_archived").columns))
            for df in dfs
        ]

    before = collect_historical_results()
    assert upkeep.archive_expired(warehouse, history, datetime(2024, 3, 24))
    assert collect_historical_results() == before


def test_string_row_version_is_compatible_with_binary_history_column(
    spark, warehouse, odd_dir
):
    claims = dataset.make_table_opener(spark, odd_dir)(
        TableAddress("", "careplan", "dbo", "claims")
    )
    assert load_table(warehouse, claims, in_full=True).merged == MergeCounts()
    history = dataset.claim_history(warehouse)
    expected_df = dataset.read_table(spark, odd_dir, "claims")
    upkeep.expire_keys(history, history.read())
    load_table(warehouse, claims, in_full=True)
    assert collect_row_counts(
        history.current(), *expected_df.columns
    ) == collect_row_counts(expected_df)


def test_rollback_preserves_loads_committed_by_rowkeep(spark, odd_dir):
    warehouse = dataset.create_seeded_warehouse(
        spark, odd_dir, "claim_history", "load_log"
    )
    history = dataset.claim_history(warehouse)
    with history.change() as load:
        appended_count = history.merge(
            dataset.read_table(spark, odd_dir, "claims"), load
        ).appended
    upkeep.roll_back_incomplete_loads(warehouse, dataset.CLAIMS)
    assert history.current().filter(f"load_id = {load.id}").count() == appended_count
    rows_after_rollback = collect_history_rows(history)
    upkeep.roll_back_incomplete_loads(warehouse, dataset.CLAIMS)
    assert collect_history_rows(history) == rows_after_rollback


def test_expired_keys_are_reinserted_on_next_load(spark, warehouse, odd_dir):
    history = dataset.claim_history(warehouse)
    claims_df = dataset.read_table(spark, odd_dir, "claims")
    assert not history.touched_by(upkeep.expire_keys(history, claims_df)).isEmpty()
    assert history.touched_by(upkeep.expire_keys(history, claims_df)).isEmpty()
    assert reload_claims(warehouse, odd_dir) == MergeCounts(claims_df.count(), 0)
