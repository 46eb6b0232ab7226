"""Tests that compare approximate aggregates with exact results and evaluate the forecast on a holdout period."""

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq

from ledgerspark.plans import estimates
from ledgerspark.sql_checks import DEFINITIONS_PATH
from tests.support import DAY_MS, MONDAY_MS, connect_duckdb, rows


def exact(data_dir, query):
    connection = connect_duckdb(data_dir)
    connection.execute(DEFINITIONS_PATH.read_text(encoding="utf-8"))
    return connection.execute(query).fetchall()


def test_distinct_order_estimates_are_within_five_percent(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    exact_counts = exact(
        data_dir,
        """SELECT ['account_month', 'account', 'month', 'all'][grouping(account, month) + 1],
            coalesce(account, ''), coalesce(month, ''), count(*), count(DISTINCT long_order_id)
        FROM (SELECT *, strftime(updated_on, '%Y-%m') AS month FROM ledger_lines)
        WHERE category IN ('payment', 'adjustment') AND account || month || long_order_id IS NOT NULL
        GROUP BY CUBE (account, month)""",
    )
    estimated = rows(estimates.distinct_orders_estimate(spark, str(data_dir)))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimated, sorted(exact_counts), strict=True
    ):
        assert group == expected_group and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_percentile_rank_error_is_within_one_percent(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    store_values = exact(
        data_dir,
        """SELECT platform, store, list(value ORDER BY value) FROM (
            SELECT 'GrabFood' AS platform, store_id AS store, status, net_sales AS value
            FROM ledger_lines WHERE category = 'payment'
            UNION ALL SELECT 'ShopeeFood', cleaned(store_id), status, transaction_amount FROM order_lines
        ) WHERE value > 0 AND store IS NOT NULL AND NOT says_cancelled(status) GROUP BY ALL""",
    )
    estimated = rows(estimates.order_value_percentiles(spark, str(data_dir)))
    for (*store_key, count, p50, p90, p99), (*expected_key, values) in zip(
        estimated, sorted(store_values), strict=True
    ):
        assert store_key == expected_key and count == len(values) and p50 <= p90 <= p99
        for quantile, value in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * count
                and upper_rank >= (quantile - 0.01) * count
            )


def test_forecast_outperforms_flat_mean_on_holdout_period(spark, sample_data, output):
    forecasts_df = estimates.store_orders_forecast(
        spark, str(sample_data / "sf0.1"), output=str(output)
    )
    assert forecasts_df.filter(
        "NOT forecast BETWEEN 0 AND 1e9 OR forecast IS NULL"
    ).isEmpty()
    errors = spark.read.parquet(
        f"{output}/forecast/2026-04-27_to_2026-05-10/errors"
    ).first()
    assert errors.forecast_squared_error < 0.9 * errors.flat_mean_squared_error


def test_holdout_bookings_do_not_leak_into_forecast(spark, sample_data, tables):
    data_dir = sample_data / "sf0.01"
    holdout_start_ms = MONDAY_MS + 84 * DAY_MS
    bookings = pq.read_table(data_dir / "gofood_bookings.parquet").to_pylist()
    training_dir = tables(
        gofood_bookings=[
            b for b in reversed(bookings) if (b["time_ms"] or 0) < holdout_start_ms
        ]
    )
    with_holdout, without_holdout = (
        rows(estimates.store_orders_forecast(spark, str(folder)).drop("actual"))
        for folder in (data_dir, training_dir)
    )
    assert with_holdout == without_holdout != []
