import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from rowkeep.operators.ordering import SkewAwareWindow, earliest_per_key, latest_per_key
from rowkeep.operators.skew import HOT_KEY_ROWS_CONF, HotKeys
from rowkeep.session import from_records
from tests.support.compare import assert_rows, collect_row_counts

COLUMNS = "key STRING, at TIMESTAMP_NTZ, id BIGINT, value INT"


@pytest.fixture
def records():
    """Return skewed records: about a third share one hot key and a third have a null key.

    Timestamps include ties and microsecond differences.
    """
    rng = random.Random(0)
    return [
        (
            rng.choice(["hot", None, str(rng.randrange(200))]),
            datetime(2024, 3, 10, 2) + timedelta(microseconds=rng.randrange(3000)),
            row_id,
            rng.choice([None, 1, 2, -3]),
        )
        for row_id in rng.sample(range(-(2**61), 2**61), 3000)
    ]


@pytest.mark.parametrize("hot_rows", [100, 1_000_000])
def test_lag_lead_and_running_totals_are_exact(spark, configure, records, hot_rows):
    configure(HOT_KEY_ROWS_CONF, hot_rows)
    expected = []
    for _, group in groupby(
        sorted(records, key=lambda row: (repr(row[0]), row[1:3])),
        key=lambda row: row[0],
    ):
        padded = [(None,) * 4, *group, (None,) * 4]
        running_total = 0
        for row_number, (prev_row, row, next_row) in enumerate(
            zip(padded, padded[1:], padded[2:], strict=False), 1
        ):
            running_total += row[3] or 0
            expected.append(
                (*row, *prev_row[2:], next_row[2], row_number, running_total)
            )

    df = from_records(spark, records, COLUMNS)
    window = SkewAwareWindow.fit(df, ["key"], ["at", "id"])
    annotated_df = window.annotate(
        df,
        previous=["id", "value"],
        following=["id"],
        totals={"number": "1", "total": "value"},
    )

    assert (window.slice_no is not None) == (hot_rows == 100)
    assert_rows(
        annotated_df,
        expected,
        *df.columns,
        "previous.*",
        "following.id",
        "number",
        "total",
    )


def test_hot_keys_are_split_into_small_window_partitions(spark, configure, records):
    configure(HOT_KEY_ROWS_CONF, 100)
    df = from_records(spark, records, COLUMNS)
    partition_sizes = Counter(
        map(
            tuple,
            df.select(
                "key", SkewAwareWindow.fit(df, ["key"], ["at", "id"]).slice_no
            ).collect(),
        )
    )
    assert max(partition_sizes.values()) < len(records) / 20


def test_global_window_without_partition_keys(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 100)
    df = spark.range(1000).repartition(7)
    numbered_df = SkewAwareWindow.fit(df, [], ["id"]).annotate(
        df, totals={"number": "1"}
    )
    assert_rows(numbered_df, [(value, value + 1) for value in range(1000)])


def test_earliest_and_latest_per_key_preserve_nulls(spark):
    df = from_records(
        spark,
        [(1, 1, "a"), (1, 2, None), (None, 1, None), (None, 3, "b")],
        "key INT, at INT, value STRING",
    )
    assert_rows(latest_per_key(df, ["key"], ["at"]), [(1, 2, None), (None, 3, "b")])
    assert_rows(earliest_per_key(df, ["key"], ["at"]), [(1, 1, "a"), (None, 1, None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(spark, configure, how):
    configure(HOT_KEY_ROWS_CONF, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr(
        "CAST(id div 2 AS INT) AS key", "id AS partner"
    )
    joined_df = HotKeys.find(skewed_df, ["key"]).join(
        skewed_df, lookup_df, how, scatter_by=["id"]
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = collect_row_counts(joined_df, "spark_partition_id()")
    assert max(partition_sizes.values()) < partition_sizes.total() / 4
