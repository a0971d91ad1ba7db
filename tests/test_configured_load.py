import json
import logging

import pytest
from rowkeep.functions.digests import DigestStyle
from rowkeep.jobs import dataset, table_loads
from rowkeep.operators.records import KeyColumn
from rowkeep.plans.config import ConfigError, parse_config
from rowkeep.plans.configured_load import load_sources, summarize_outcomes
from rowkeep.sources.layout import FileLayout
from rowkeep.sources.tables import ReplicatedTable
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.folders import write_files
from tests.support.workbooks import build_xlsx

PRIMARY_KEY = [{"column_name": "id", "data_type": "int", "length": 4}]
MSSQL_SOURCE = {
    "type": "mssql",
    "server": "source.invalid",
    "database": "shop",
    "schema": "dbo",
    "tables": [
        {"name": "absent"},
        {"name": "direct", "psa_only": True},
        {"name": "staged", "psa_only": False},
    ],
}
CSV_SOURCE = {
    "type": "csv",
    "files": [
        {
            "vendor_name": "v",
            "process_name": "text",
            "path": "text",
            "archive_file": True,
            "archive_file_path": "done",
        }
    ],
}
EXCEL_SOURCE = {
    "type": "excel",
    "files": [
        {
            "vendor_name": "v",
            "process_name": "book",
            "path": "book",
            "primary_key": PRIMARY_KEY,
        }
    ],
}


def build_config(spark, *sources, **destination):
    return parse_config(
        spark, json.dumps({"source": sources, "destination": destination})
    )


@pytest.fixture
def open_table(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "text/a.txt": "x|y\n1|2\n1|2",
            "book/a.xlsx": build_xlsx([["id", "name"], [1, "a"], ["?", "b"]]),
        },
    )
    return lambda address: (
        None
        if address.name == "absent"
        else ReplicatedTable("shop", address.name, ("id",), spark.range(3))
    )


def test_reports_all_config_errors_before_loading(spark):
    with pytest.raises(ConfigError) as exc_info:
        build_config(
            spark,
            {"type": "ftp"},
            MSSQL_SOURCE,
            {"type": "csv", "files": [{"vendor_name": "v", "archive_file": True}]},
        )
    assert exc_info.value.problems == [
        (1, 0, "UNKNOWN_TYPE"),
        (3, 1, "MISSING_ARCHIVE_PATH"),
        (3, 1, "MISSING_PATH"),
        (3, 1, "MISSING_PROCESS"),
    ]


def test_parses_file_settings(spark):
    settings = {
        "delimiter": "\t",
        "first_row_header": False,
        "skip_rows": -1,
        "columns": ["id"],
        "psa_batch_size": 5,
    }
    config = build_config(
        spark,
        {"type": "csv", "files": [EXCEL_SOURCE["files"][0] | settings]},
        digest="wide",
    )
    [feed] = config.feeds
    assert feed.layout == FileLayout(
        "csv", ("id",), "\t", has_header=False, skip_rows=-1
    )
    assert (feed.keys, feed.batch_size, feed.archive_path) == (
        (KeyColumn("id", "int", 4),),
        5,
        None,
    )
    assert config.promote and config.digest == DigestStyle.WIDE


def test_loads_all_source_types_idempotently(spark, warehouse, zone, open_table):
    config = build_config(spark, MSSQL_SOURCE, CSV_SOURCE, EXCEL_SOURCE)
    expected = [
        ("SHOP", "ABSENT", "mssql", "MISSING", 0, 0, 0, 0, 0, 0, 0),
        ("SHOP", "DIRECT", "mssql", "LOADED", 0, 3, 0, 3, 0, 3, 3),
        ("SHOP", "STAGED", "mssql", "LOADED", 0, 3, 0, 3, 0, 3, 3),
        ("V", "TEXT", "csv", "LOADED", 0, 2, 0, 1, 0, 1, 1),
        ("V", "BOOK", "excel", "LOADED", 0, 2, 1, 1, 1, 1, 1),
    ]
    assert_rows(
        summarize_outcomes(
            warehouse, load_sources(warehouse, config, open_table, zone)
        ),
        expected,
    )
    rerun_df = summarize_outcomes(
        warehouse, load_sources(warehouse.reopened(), config, open_table, zone)
    )
    assert_rows(
        rerun_df,
        [(row[1], 0, row[-2]) for row in expected],
        "process",
        "versions_added",
        "versions",
    )
    assert [
        warehouse.stage(f"STG_SHOP_{name}").exists() for name in ("DIRECT", "STAGED")
    ] == [False, True]
    assert_rows(
        warehouse.history("PSA_V_BOOK").read(),
        [(warehouse.data_sources.id_of("v"),)],
        "data_source_id",
    )


def test_rows_stay_in_staging_when_promotion_is_disabled(
    spark, warehouse, zone, open_table
):
    outcomes = load_sources(
        warehouse,
        build_config(spark, MSSQL_SOURCE, CSV_SOURCE, load_psa=False),
        open_table,
        zone,
    )
    expected = [("ABSENT", 0, 0), ("DIRECT", 3, 3), ("STAGED", 3, 0), ("TEXT", 2, 0)]
    assert_rows(
        summarize_outcomes(warehouse, outcomes),
        expected,
        "process",
        "rows_read",
        "versions",
    )


def test_failed_feed_does_not_block_other_feeds(spark, warehouse, zone, open_table):
    def raise_connection_error(address):
        raise ConnectionError(address.server)

    with pytest.raises(ExceptionGroup, match="3 of 4 feeds"):
        load_sources(
            warehouse,
            build_config(spark, MSSQL_SOURCE, CSV_SOURCE),
            raise_connection_error,
            zone,
        )
    assert warehouse.history("PSA_V_TEXT").read().count() == 1


def test_continue_from_resumes_from_legacy_tables(spark, warehouse, zone, sample_dir):
    legacy_paths = {
        name: dataset.table_path(sample_dir, name)
        for name in ("load_log", "table_registry", "data_sources")
    }
    legacy_paths["histories"] = {
        "psa_careplan_claims": dataset.table_path(sample_dir, "claim_history")
    }
    config = build_config(
        spark,
        MSSQL_SOURCE | {"database": "careplan", "tables": [{"name": "claims"}]},
        continue_from=legacy_paths,
    )
    for _ in range(2):
        load_sources(
            warehouse.reopened(),
            config,
            dataset.make_table_opener(spark, sample_dir),
            zone,
        )
        history_df = (
            dataset.claim_history(warehouse)
            .read()
            .withColumnRenamed("version_id", "stored_version_id")
        )
        columns = "claim_id stored_version_id load_id data_source_id record_uid record_hash is_current".split()
        assert_matches_sql(
            history_df.select(*columns), sample_dir, table_loads.INCREMENTAL_HISTORY_SQL
        )
    assert_matches_sql(
        warehouse.registry.read().drop("action"),
        sample_dir,
        "SELECT * FROM table_registry",
    )
