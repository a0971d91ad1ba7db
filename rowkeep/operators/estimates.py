"""Estimates for sizing loads before they run, based on compact sketches that can be merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeep.functions.sql import identifier_list, quote_identifier
from rowkeep.operators.changes import compute_hourly_volume
from rowkeep.operators.control import COMPLETE
from rowkeep.session import materialize

# 2^16 registers give a standard error of 0.4 percent in 32 KB.
_HLL_BITS = 16
# A KLL sketch of this size has a rank error below 0.05 percent and stores 64-bit keys without precision loss.
_KLL_SIZE = 8192
_KLL_MERGE_TASKS = 256
_QUANTILE_ACCURACY = 2000
_VERSION_BUCKETS = 1024

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168


def estimate_daily_changed_keys(
    changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact `change_rows` per `table_name` and `change_day`, with approximate distinct counts of the keys
    changed on that day (`keys_that_day`) and from that day onward (`keys_since`)."""
    daily_df = changes_df.groupBy(
        "table_name", expr("CAST(committed_at AS DATE) AS change_day")
    ).agg(
        expr("count(*) AS change_rows"),
        expr(
            f"hll_sketch_agg(xxhash64({identifier_list(keys)}), {_HLL_BITS}) AS sketch"
        ),
    )
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY table_name ORDER BY change_day DESC)"
    )
    return daily_df.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS keys_that_day",
        f"hll_sketch_estimate({cumulative_sketch}) AS keys_since",
    )


def estimate_partition_bounds(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Estimate bounds on the integer column `key` that partition `df` evenly, even if the key is sparse or skewed.

    Returns `bound_no` (1 to `num_partitions` - 1), its `upper_bound` and the exact `table_rows`; empty if `df` is.
    """
    quantile_ranks = ", ".join(
        f"{bound_no / num_partitions}D" for bound_no in range(1, num_partitions)
    )
    # Merge in two stages so that no single task receives the sketches of all the others.
    sketches_df = df.groupBy(expr(f"spark_partition_id() % {_KLL_MERGE_TASKS}")).agg(
        expr(
            f"kll_sketch_agg_bigint(CAST({quote_identifier(key)} AS BIGINT), {_KLL_SIZE}) AS sketch"
        ),
        expr("count(*) AS table_rows"),
    )
    return (
        sketches_df.selectExpr(
            "kll_merge_agg_bigint(sketch) AS sketch", "sum(table_rows) AS table_rows"
        )
        .filter("kll_sketch_get_n_bigint(sketch) > 0")
        .selectExpr(
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({quantile_ranks})))",
            "table_rows",
        )
        .selectExpr("pos + 1 AS bound_no", "col AS upper_bound", "table_rows")
    )


def load_lag(changes_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compute the lag in seconds from each change's commit to the end of the first completed load that covered it.

    `log_df` is the load log of a single database. Returns one row per such load, with exact `changes` and
    `max_lag_s`, and approximate `median_lag_s` and `p95_lag_s`.
    """
    prior_loads_window = "PARTITION BY lower(table_name) ORDER BY change_log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    completed_df = log_df.filter(
        f"status = '{COMPLETE}' AND ended_at IS NOT NULL AND change_version IS NOT NULL"
    )
    loads_df = completed_df.selectExpr(
        "change_log_id",
        "lower(table_name) AS table_name",
        "ended_at",
        f"max(change_version) OVER ({prior_loads_window}) AS covered_before",
        "change_version AS covered_after",
    ).filter("(covered_before < covered_after) IS NOT FALSE")

    # Bucket the versions to turn the range join into an equi-join where each change matches roughly one load.
    min_version, max_version = completed_df.selectExpr(
        "coalesce(min(change_version), 0)", "coalesce(max(change_version), 0)"
    ).first()
    bucket_width = (max_version - min_version) // _VERSION_BUCKETS + 1

    def bucket_sql(version_column: str) -> str:
        return f"greatest({version_column}, {min_version}L) div {bucket_width}L"

    load_buckets_df = loads_df.selectExpr(
        "*",
        f"explode(sequence({bucket_sql('covered_before')}, {bucket_sql('covered_after')})) AS bucket",
    )
    lags_df = (
        changes_df.filter(f"change_version <= {max_version}L")
        .distinct()
        .selectExpr(
            "lower(table_name) AS table_name",
            "change_version",
            "committed_at",
            f"{bucket_sql('change_version')} AS bucket",
        )
        .join(load_buckets_df, ["table_name", "bucket"])
        .filter(
            "change_version <= covered_after AND (change_version > covered_before) IS NOT FALSE"
        )
        .selectExpr(
            "change_log_id",
            "table_name",
            "CAST(floor(CAST(ended_at - committed_at AS DECIMAL(18, 6))) AS BIGINT) AS lag",
        )
    )
    return (
        lags_df.groupBy("change_log_id", "table_name")
        .agg(
            expr("count(*) AS changes"),
            expr(
                f"percentile_approx(lag, array(0.5D, 0.95D), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
            expr("max(lag) AS max_lag_s"),
        )
        .selectExpr(
            "change_log_id",
            "table_name",
            "changes",
            "quantiles[0] AS median_lag_s",
            "quantiles[1] AS p95_lag_s",
            "max_lag_s",
        )
    )


def forecast_hourly_volume(
    changes_df: DataFrame, holdout_hours: int = _HOURS_PER_WEEK
) -> DataFrame:
    """Forecast each table's change volume for the feed's last `holdout_hours` from earlier hours, and flag bursts.

    Returns `hour_start`, `actual_changes`, `expected_changes` and `is_burst` (actual > 3 * expected + 10). The
    result is empty if there is less than a day of training data.

    The baseline model is the mean by hour of day. The robust model is the median by hour of day, split by weekday
    and weekend, so past bulk updates do not inflate it. A table uses the robust model only if its mean absolute error
    is more than 10 percent below the baseline's in a backtest on the last training week, fitted on the weeks before.
    """
    # From here on there is one row per table and hour, regardless of the feed's size.
    hourly_df = _fill_missing_hours(
        materialize(
            compute_hourly_volume(changes_df).select(
                "table_name", "hour_start", "changes"
            )
        )
    )
    hourly_df = hourly_df.filter(
        f"hours_in_feed >= {holdout_hours + _HOURS_PER_DAY}"
    ).selectExpr(
        "*",
        f"hours_before_last - {holdout_hours} AS age",
        "hour(hour_start) AS hour",
        "weekday(CAST(hour_start AS DATE)) >= 5 AS is_weekend",
    )

    def build_forecast_exprs(min_age: int, prefix: str) -> list[str]:
        training_value = f"IF(age >= {min_age}, actual_changes, NULL)"
        return [
            f"avg({training_value}) OVER (PARTITION BY table_name, hour) AS {prefix}_plain",
            f"percentile({training_value}, 0.5) OVER (PARTITION BY table_name, hour, is_weekend) AS {prefix}_robust",
        ]

    def backtest_mae_sql(prediction: str) -> str:
        in_backtest = f"age >= 0 AND age < {_HOURS_PER_WEEK}"
        return f"avg(IF({in_backtest}, abs(actual_changes - {prediction}), NULL)) OVER (PARTITION BY table_name)"

    use_robust_model = f"{backtest_mae_sql('coalesce(trial_robust, trial_plain)')} < 0.9 * {backtest_mae_sql('trial_plain')}"
    return (
        hourly_df.repartition("table_name")
        .selectExpr(
            "*",
            *build_forecast_exprs(_HOURS_PER_WEEK, "trial"),
            *build_forecast_exprs(0, "final"),
        )
        .selectExpr(
            "*",
            f"IF({use_robust_model}, coalesce(final_robust, final_plain), final_plain) AS expected_changes",
        )
        .filter("age < 0")
        .selectExpr(
            "table_name",
            "hour_start",
            "actual_changes",
            "expected_changes",
            "actual_changes > 3 * expected_changes + 10 AS is_burst",
        )
    )


def _fill_missing_hours(counts_df: DataFrame) -> DataFrame:
    """Return each table's `actual_changes` for every hour in the whole feed's time range, filling gaps with 0."""
    all_hours = counts_df.selectExpr(
        "sequence(min(hour_start), max(hour_start), INTERVAL 1 HOUR)"
    ).scalar()
    return (
        counts_df.select("table_name")
        .distinct()
        .withColumn("span", all_hours)
        .selectExpr(
            "table_name",
            "size(span) AS hours_in_feed",
            "posexplode(reverse(span)) AS (hours_before_last, hour_start)",
        )
        .join(counts_df, ["table_name", "hour_start"], "left")
        .withColumn("actual_changes", expr("coalesce(changes, 0)"))
    )
