"""Check the query plan properties that keep loads efficient on large tables."""

import re

import pytest

from rowkeep.jobs import dataset
from rowkeep.plans import upkeep
from rowkeep.sources.files import scan_folder
from rowkeep.sources.layout import FileLayout
from tests.support.folders import write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def get_shuffled_columns(plan):
    """Return the set of input columns for each shuffle exchange in the plan."""
    return [
        set(columns.split(", "))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    ]


def test_incremental_extract_pushes_down_filters_and_shuffles_only_keys(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        dataset.open_tracked_table(spark, sample_dir, "claims").extract(since=5)
    )
    assert "EqualTo(table_name,claims), GreaterThan(change_version,5)" in plan
    assert (
        "ReadSchema: struct<change_version:bigint,table_name:string,claim_id:bigint>"
        in plan
    )
    assert get_shuffled_columns(plan) == [{"claim_id"}]


def test_small_batch_looks_up_digests_without_shuffling_history(
    spark, sample_dir, plan_of
):
    history = dataset.open_stored_claim_history(spark, sample_dir)
    upkeep.compact(history)
    plan = plan_of(
        history.current(spark.range(10).toDF("claim_id")).select(
            "claim_id", "record_hash"
        )
    )
    assert "EqualTo(is_current,1)" in plan
    assert (
        "ReadSchema: struct<record_hash:string,is_current:int,claim_id:bigint>" in plan
    )
    assert get_shuffled_columns(plan) == []


def test_adopted_history_prunes_unused_digest_columns(spark, sample_dir, plan_of):
    plan = plan_of(
        dataset.open_stored_claim_history(spark, sample_dir)
        .read()
        .select("claim_id", "load_seq")
    )
    assert "sha1" not in plan
    assert "ReadSchema: struct<version_id:bigint,claim_id:bigint>" in plan


def test_file_contents_are_never_shuffled(zone, tmp_path, configure, plan_of):
    configure("spark.rowkeep.files.blockBytes", 8)
    write_files(tmp_path, {"small.txt": "id\n1", "large.txt": "id\n1\n2\n3\n4\n5\n6"})
    shuffles = get_shuffled_columns(
        plan_of(scan_folder(zone, ".", FileLayout("csv", ("id",))).records())
    )
    assert shuffles and not any(
        columns & {"content", "text", "rows", "cells"} for columns in shuffles
    )


def test_text_is_parsed_once_in_jvm_despite_downstream_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        dataset.scan_feed(spark, sample_dir, dataset.LAB_RESULTS)
        .records()
        .filter("test_code IS NULL")
    )
    assert plan.count("regexp_extract_all(text") == 1
    assert "Python" not in plan and "Arrow" not in plan
