from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from rowkeep import storage
from rowkeep.session import run_concurrently, new_scratch_path, temporary_folder
from rowkeep.warehouse import Feed, Registration, Warehouse
from tests.support.compare import assert_rows


@pytest.fixture
def stage(warehouse):
    table = warehouse.stage("STG_A_B")
    assert table.create(StructType.fromDDL("id BIGINT"))
    return table


def test_create_is_noop_for_existing_table(spark, stage):
    stage.append(spark.range(2))
    assert not stage.create(StructType.fromDDL("other STRING"))
    assert_rows(stage.read(), [(0,), (1,)])


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, stage):
    stage.append(spark.range(2))
    snapshot_df = stage.read()
    stage.replace(snapshot_df.selectExpr("id + 10 AS id"))
    stage.append(spark.range(1))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(stage.read(), [(10,), (11,), (0,)])
    assert [Path(folder).name for folder in stage.unused_folders()] == [
        "0000000000",
        "0000000001",
    ]


def test_failed_write_leaves_table_unchanged(spark, stage):
    stage.append(spark.range(2))
    with pytest.raises(PySparkException):
        stage.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert stage.read().count() == 2
    assert stage.append(spark.range(3)).rows == 3
    assert stage.read().count() == 5


def test_truncate_preserves_schema(spark, stage):
    stage.append(spark.range(2))
    stage.truncate()
    assert not stage.may_have_rows()
    assert stage.read().dtypes == [("id", "bigint")]


def test_load_commits_multiple_tables_atomically(spark, warehouse):
    tables = [warehouse.archive("H"), warehouse.quarantine("H")]
    load = warehouse.log.start("a", "b")
    for table in tables:
        table.create(StructType.fromDDL("id BIGINT"))
        table.append(spark.range(3), load.id)
    assert [table.read().count() for table in tables] == [0, 0]
    warehouse.log.complete(load)
    assert [table.read().count() for table in tables] == [3, 3]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_supports_special_characters_in_table_names_and_root_path(
    spark, tmp_path, prefix
):
    warehouse = Warehouse(spark, f"{prefix}{tmp_path}/with blank%20")
    names = ["../up", "a*[b]", "_x", "É:1", "~41~"]
    for row_count, name in enumerate(names, 1):
        warehouse.stage(name).create(StructType.fromDDL("id BIGINT"))
        warehouse.stage(name).append(spark.range(row_count))
        assert warehouse.stage(name).read().count() == row_count
    assert len(list((tmp_path / "with blank%20" / "stg").iterdir())) == len(names)
    assert_rows(warehouse.tables(), [("stg", name) for name in names])


def test_only_completed_loads_advance_resume_version(warehouse):
    log = warehouse.log
    assert log.resume_version("db", "t") is None
    log.complete(log.start("DB", "T", 0))
    log.start("db", "t", 150)
    log.complete(log.start("db", "other", 200))
    with pytest.raises(ZeroDivisionError), log.load("db", "t", 300):
        raise ZeroDivisionError
    assert warehouse.reopened().log.resume_version("db", "t") == 0
    expected = [
        (1, 0, "COMPLETE", True),
        (2, 150, "STARTED", None),
        (3, 200, "COMPLETE", True),
        (4, 300, "STARTED", None),
    ]
    assert_rows(
        log.entries(),
        expected,
        "change_log_id",
        "change_version",
        "status",
        "ended_at >= started_at",
    )


def test_concurrent_loads_get_unique_ids(spark, warehouse):
    loads = run_concurrently(spark, [lambda: warehouse.log.start("a", "b")] * 16)
    assert sorted(load.id for load in loads) == list(range(1, 17))


def test_reregistering_feed_preserves_logical_id_and_updates_batch_size(warehouse):
    warehouse.registry.register(Feed("lab", "results"), Feed("bank", "payments", 10))
    [updated] = warehouse.reopened().registry.register(Feed("Lab", "Results", -1))
    assert (
        updated
        == warehouse.reopened().registry.find(2)
        == Registration(2, "STG_LAB_RESULTS", "PSA_LAB_RESULTS", -1)
    )
    assert_rows(
        warehouse.registry.read(), [(1, 10), (2, -1)], "logical_id", "batch_size"
    )
    with pytest.raises(LookupError):
        warehouse.registry.find(3)


def test_vendor_registration_deduplicates_case_insensitively(warehouse):
    assert warehouse.data_sources.id_of("lab") is None
    warehouse.data_sources.register(["lab", "Lab"])
    warehouse.reopened().data_sources.register(["o'bank", "LAB"])
    assert_rows(warehouse.data_sources.read(), [(1, "LAB"), (2, "O'BANK")])
    assert warehouse.data_sources.id_of("O'Bank") == 2


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with temporary_folder(spark, "rows") as folder:
        storage.write_json_atomic(f"{folder}/note.json", [1])
        assert storage.read_json(f"{folder}/note.json") == [1]
    assert not Path(folder).exists()
