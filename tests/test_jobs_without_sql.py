"""Check that estimates stay within their error bounds and that serialized output matches Python's."""

import hashlib
import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

from rowkeep.jobs import change_feed, row_formats
from tests.support.compare import assert_rows, collect_row_counts, read_stored_rows


def read_distinct_changes(data_dir):
    return list(
        {
            tuple(row.values()): row
            for row in read_stored_rows(data_dir, "tracked_changes")
        }.values()
    )


def is_approx_quantile(value, sorted_values, quantile, relative_error):
    return (
        bisect_left(sorted_values, value) / len(sorted_values)
        <= quantile + relative_error
        and bisect_right(sorted_values, value) / len(sorted_values)
        >= quantile - relative_error
    )


def test_changed_key_estimates_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in read_stored_rows(data_dir, "tracked_changes"):
        keys_by_day[row["table_name"], row["committed_at"].date()].append(
            (row["claim_id"], row["line_no"])
        )
    estimates = change_feed.estimate_changed_keys(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*day, len(keys)) for day, keys in keys_by_day.items()
    )
    for table, day, _, daily_estimate, cumulative_estimate in estimates:
        keys_since = {
            key
            for (name, other_day), keys in keys_by_day.items()
            if name == table and other_day >= day
            for key in keys
        }
        for estimate, exact in (
            (daily_estimate, len(set(keys_by_day[table, day]))),
            (cumulative_estimate, len(keys_since)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_extract_bounds_are_existing_keys_at_expected_quantiles(spark, data_dir):
    bounds = change_feed.estimate_extract_bounds(spark, data_dir).collect()
    for table in ("claims", "claim_lines", "tracked_changes"):
        keys = sorted(row["claim_id"] for row in read_stored_rows(data_dir, table))
        table_bounds = sorted(row[1:] for row in bounds if row.source_table == table)
        assert [bound_no for bound_no, _, _ in table_bounds] == (
            list(range(1, 32)) if keys else []
        )
        assert [bound for _, bound, _ in table_bounds] == sorted(
            bound for _, bound, _ in table_bounds
        )
        for bound_no, bound, table_rows in table_bounds:
            assert bound in keys and table_rows == len(keys)
            assert is_approx_quantile(bound, keys, bound_no / 32, 0.002)


def test_load_lag(spark, data_dir):
    loads = [
        entry
        for entry in sorted(
            read_stored_rows(data_dir, "load_log"),
            key=lambda entry: entry["change_log_id"],
        )
        if entry["status"] == "COMPLETE"
        and entry["database_name"].lower() == "careplan"
        if entry["ended_at"] and entry["change_version"] is not None
    ]
    lags = defaultdict(list)
    for change in read_distinct_changes(data_dir):
        for load in loads:
            if (
                load["table_name"].lower() == change["table_name"]
                and load["change_version"] >= change["change_version"]
            ):
                lag_seconds = (load["ended_at"] - change["committed_at"]) // timedelta(
                    seconds=1
                )
                lags[load["change_log_id"], change["table_name"]].append(lag_seconds)
                break
    estimates = change_feed.estimate_load_lag(spark, data_dir).collect()
    assert Counter((*row[:3], row.max_lag_s) for row in estimates) == Counter(
        (*load, len(load_lags), max(load_lags)) for load, load_lags in lags.items()
    )
    for row in estimates:
        assert is_approx_quantile(row.median_lag_s, sorted(lags[row[:2]]), 0.5, 0.01)
        assert is_approx_quantile(row.p95_lag_s, sorted(lags[row[:2]]), 0.95, 0.01)


def test_volume_baseline_error_is_comparable_to_hourly_mean(spark, data_dir):
    counts = Counter(
        (
            change["table_name"],
            change["committed_at"].replace(minute=0, second=0, microsecond=0),
        )
        for change in read_distinct_changes(data_dir)
    )
    predictions = list(
        collect_row_counts(
            change_feed.detect_change_volume_anomalies(spark, data_dir)
        ).elements()
    )
    assert {row[0] for row in predictions} == {table for table, _ in counts}
    for table in {table for table, _ in counts}:
        first, last = (agg(hour for _, hour in counts) for agg in (min, max))
        hours = [
            first + timedelta(hours=step)
            for step in range((last - first) // timedelta(hours=1) + 1)
        ]
        hourly_means = {
            hour_of_day: mean(
                counts[table, hour] for hour in hours[:-168] if hour.hour == hour_of_day
            )
            for hour_of_day in range(24)
        }
        table_predictions = sorted(row[1:] for row in predictions if row[0] == table)
        assert [row[:2] for row in table_predictions] == [
            (hour, counts[table, hour]) for hour in hours[-168:]
        ]
        for _, actual, expected, is_burst in table_predictions:
            assert (
                math.isfinite(expected)
                and expected >= 0
                and is_burst == (actual > 3 * expected + 10)
            )
        mean_abs_error = mean(
            abs(actual - expected) for _, actual, expected, _ in table_predictions
        )
        assert mean_abs_error <= 1.1 * mean(
            abs(actual - hourly_means[hour.hour])
            for hour, actual, _, _ in table_predictions
        )


def test_envelopes_serialize_each_claim_line_as_compact_json(spark, data_dir):
    def serialize_field(name, value):
        if value is not None and name == "charged_amt":
            return f'"{name}":{value}'
        if value is not None and name == "service_dt":
            value = value.isoformat(timespec="milliseconds")
        return f'"{name}":{json.dumps(value, ensure_ascii=False)}'

    lines = read_stored_rows(data_dir, "claim_lines")
    expected = [
        (
            True,
            "",
            "{" + ",".join(serialize_field(*item) for item in line.items()) + "}",
        )
        for line in lines
    ]
    assert_rows(
        row_formats.stage_json_envelopes(spark, data_dir),
        expected,
        "change_dt IS NOT NULL",
        "metadata",
        "record",
    )
