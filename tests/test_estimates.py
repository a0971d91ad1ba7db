from datetime import datetime, timedelta

from rowkeep.operators.estimates import (
    estimate_daily_changed_keys,
    estimate_partition_bounds,
    forecast_hourly_volume,
)
from rowkeep.operators.profiling import discover_keys
from rowkeep.session import from_records
from tests.support.compare import assert_rows, collect_row_counts


def build_change_feed(spark, hourly_counts):
    """Build a change feed with the given number of changes per hour, starting on a Monday at midnight."""
    changes = [
        (
            "t",
            "U",
            hour * 1000 + i,
            datetime(2024, 3, 4, minute=30) + timedelta(hours=hour),
        )
        for hour, count in enumerate(hourly_counts)
        for i in range(count)
    ]
    return from_records(
        spark,
        changes,
        "table_name STRING, operation STRING, change_version INT, committed_at TIMESTAMP_NTZ",
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    weekly_pattern = [9] * 120 + [1] * 48
    hourly_counts = weekly_pattern * 4
    hourly_counts[170], hourly_counts[-5] = 500, 40
    predictions = (
        forecast_hourly_volume(build_change_feed(spark, hourly_counts))
        .orderBy("hour_start")
        .collect()
    )
    assert [row.expected_changes for row in predictions] == weekly_pattern
    assert [row.actual_changes for row in predictions if row.is_burst] == [40]


def test_forecast_requires_full_day_of_training_data(spark):
    assert forecast_hourly_volume(build_change_feed(spark, [1] * 191)).count() == 0
    assert forecast_hourly_volume(build_change_feed(spark, [1] * 192)).count() == 168


def test_partition_bounds_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(0, 900_000, 1, 12).selectExpr(
        f"{2**62}L + IF(id < 300000, 0, id) AS key"
    )
    for bound_no, bound, _ in collect_row_counts(
        estimate_partition_bounds(df, "key", 32)
    ):
        rank = bound - 2**62
        assert (
            rank == 0
            if bound_no / 32 < 1 / 3
            else abs(rank / 900_000 - bound_no / 32) < 0.002
        )


def test_distinct_key_counts_stay_accurate_beyond_sketch_capacity(spark):
    changes_df = spark.range(600_000).selectExpr(
        "'t' AS table_name",
        "id div 2 AS key",
        "DATE '2024-03-01' + INT(id div 400000) AS committed_at",
    )
    day1, day2 = (
        estimate_daily_changed_keys(changes_df, ["key"]).orderBy("change_day").collect()
    )
    for estimate, exact in (
        (day1.keys_that_day, 200_000),
        (day1.keys_since, 300_000),
        (day2.keys_since, 100_000),
    ):
        assert abs(estimate - exact) < 0.02 * exact


def test_key_discovery_respects_max_width(spark):
    df = spark.range(100).selectExpr(
        "id div 10 AS tens",
        "id % 10 AS ones",
        "id AS whole",
        "0 AS same",
        "id % 2 AS odd",
    )
    assert_rows(
        discover_keys(df, df.columns, max_width=2),
        [("whole", 1, 100, 100), ("tens,ones", 2, 100, 100)],
    )
